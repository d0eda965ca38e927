"""Number crosswalk by hand, and subscriber retention against SQL over the same tables."""

from pyspark.sql import functions as F

from gantry.plans import people
from tests.helpers import duck_rows, same_multiset, spark_rows

# An example number with a valid check character, made up for the test, and its old form.
NUMBER, OLD = "11010519491231002X", "110105491231002"


def test_slips_of_typing_are_repaired(spark):
    entered = {
        NUMBER: NUMBER, NUMBER.lower(): NUMBER, f" \t{NUMBER}\n": NUMBER, OLD: NUMBER, "１１" + NUMBER[2:]: NUMBER,
        "110105194912310021": None, "E1234567": None, "": None, "9" * 15: None, NUMBER + "X": None,
    }
    frame = spark.createDataFrame([(k,) for k in [*entered, None]], "doc_number string")
    stays = spark.createDataFrame([(OLD,), (OLD,), ("only here",)], "id_number string")
    residents = spark.createDataFrame([(NUMBER,), (OLD,), (None,), ("bad",)], "id_number string")
    found = {row.entered: tuple(row)[1:] for row in people.number_crosswalk(frame.union(frame), stays, residents).collect()}
    wanted = {k: (number, 2, 2 if k == OLD else 0, 2 if number else 0) for k, number in entered.items()}
    assert found == wanted | {"only here": (None, 0, 1, 0)}


def test_crosswalk_counts_every_row(spark, data_dir):
    found = people.document_number_crosswalk(spark, data_dir).agg(F.sum("crossings"), F.sum("stays"), F.count("*"))
    assert spark_rows(found) == duck_rows(data_dir, """SELECT (SELECT count(doc_number) FROM crossing_records), (SELECT count(id_number) FROM lodging_stays),
        (SELECT count(*) FROM (SELECT doc_number FROM crossing_records WHERE doc_number IS NOT NULL UNION SELECT id_number FROM lodging_stays WHERE id_number IS NOT NULL))""")


def test_retention_equals_sql(spark, data_dir):
    found = spark_rows(people.subscriber_retention(spark, data_dir))
    assert found and same_multiset(found, duck_rows(data_dir, people.SUBSCRIBER_RETENTION_SQL))
