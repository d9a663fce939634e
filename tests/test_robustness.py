"""End-to-end job tests for conditions that the flight datasets do not cover."""

import re
from pathlib import Path


def test_readme_example_runs(spark, data_dir, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    exec(
        example.replace("flights.parquet", f"{data_dir('sf0.001')}/flights.parquet"),
        {"spark": spark},
    )
    assert "f1_score" in capsys.readouterr().out
