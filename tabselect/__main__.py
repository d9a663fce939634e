"""Run a job with ``python -m tabselect``, or by passing this file to ``spark-submit``."""

from tabselect.cli import main

if __name__ == "__main__":
    main()
