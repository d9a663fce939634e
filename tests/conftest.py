import os

import pytest
from pyspark.sql import SparkSession

from tabselect.operators.roles import LabelledTable
from tabselect.sources.tables import read_csv

# Synthetic flight data with a blank column name, nulls, negative values, frequency ties and a constant column.
MINI_FLIGHTS = """\
,FlightDate,Airline,Tail_Number,Cancelled,Diverted,DepTime,DepDelay,Distance,Year,Month
0,2020-01-05,Alpha,N1,False,False,900.0,-5.0,300.0,2020,1
1,2020-01-06,Alpha,N2,False,False,1200.0,10.0,500.0,2020,1
2,2020-02-07,Alpha,N1,False,False,1500.0,0.0,300.0,2020,2
3,2020-02-08,Beta,N3,False,True,1800.0,45.0,900.0,2020,2
4,2020-03-09,Beta,N3,False,False,600.0,-2.0,700.0,2020,3
5,2020-03-10,Gamma,N4,False,False,2100.0,20.0,400.0,2020,3
6,2020-04-11,Alpha,N2,False,,1000.0,2.0,400.0,2020,4
7,2020-03-20,Beta,,True,False,,,600.0,2020,3
8,2020-04-01,Gamma,,True,False,,,200.0,2020,4
9,2020-04-02,Gamma,N4,True,False,,,400.0,2020,4
"""


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that resolves a flight dataset name to its folder under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )

    def get_dataset_path(name: str) -> str:
        path = os.path.join(os.environ["TEST_DATA_DIR"], name)
        if name == "odd" and not os.path.isdir(path):
            pytest.skip("TEST_DATA_DIR has no folder of odd tables")
        return path

    return get_dataset_path


@pytest.fixture(scope="session")
def mini_flights_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("mini") / "flights.csv"
    path.write_text(MINI_FLIGHTS)
    return str(path)


@pytest.fixture(scope="session")
def mini_flights(spark, mini_flights_csv):
    return read_csv(spark, mini_flights_csv)


@pytest.fixture(scope="session")
def mini_table(mini_flights):
    return LabelledTable.of(
        mini_flights.withColumnRenamed("_c0", "row_id"), "Cancelled", "row_id"
    )
