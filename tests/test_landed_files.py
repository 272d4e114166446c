"""Lines of landed files keep their numbers, however Spark splits the files.  All lines are made up for the tests."""

import os

import pytest

from tidewater.plans import layers
from tidewater.plans.layers import Warehouse
SPECS = (
    "source_name string, source_description string, source_file_name string, source_folder string, file_extension string, "
    "destination_schema string, destination_table string, field_terminator string, row_terminator string, text_qualifier string, "
    "file_encoding string, load_type string, first_row int, is_header_present boolean, is_active boolean"
)


@pytest.fixture()
def landed(scratch):
    def write(files):
        os.makedirs(f"{scratch}/in", exist_ok=True)
        for name, data in files.items():
            with open(f"{scratch}/in/{name}", "wb") as f:
                f.write(data)
        return f"{scratch}/in"

    return write


def test_a_bronze_load_counts_lines_for_each_file(spark, landed, scratch):
    view = b"Tent,Tents,6/1/2017 10:02,Jun,10,Outdoors,10.0.0.1,/p"
    folder = landed(
        {
            "access_a.csv": b"\n".join([b"h", view, b"cut", b"", view, b""]), "access_b.csv": b"h\n", "returns_a.csv": b"h\nx\n",
            "words.csv": b"FIELDS,DESCRIPTION\r\na,: x\r\nnone\r\n",
        }
    )

    def spec(name, pattern, table, end, active=None):
        schema = "etl" if table == "field_dictionary" else "bronze"
        return name, None, pattern, None, "csv", schema, table, ",", end, None, None, None, None, None, active

    specs = spark.createDataFrame(
        [
            spec("views", "access_*.csv", "tokenized_access_logs", "\\n"),
            spec("dictionary", "words.csv", "field_dictionary", "\\r\\n"),
            spec("returns", "returns_*.csv", "supply_chain_data", "\\n", False),
        ],
        SPECS,
    )
    for _ in range(2):  # a second load replaces the first
        wh = Warehouse.open(spark, f"{scratch}/wh")
        rows = {tuple(r) for r in layers.load_bronze_files(wh, folder, specs).collect()}
        assert rows == {
            ("access_a.csv", "bronze.tokenized_access_logs", 2, 2, 3),
            ("access_b.csv", "bronze.tokenized_access_logs", 0, 0, None),
            ("words.csv", "etl.field_dictionary", 1, 1, 3),
        }
        assert wh.store.read("bronze", "tokenized_access_logs").count() == 2
        assert wh.store.read("etl", "field_dictionary").collect() == [("a", ": x")]
