from formledger.operators.components import connected_components
from formledger.plans import registrants, returns


def test_components_of_a_long_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (60, 50), (50, 60)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 50: 50, 60: 50}


def test_each_batch_has_as_many_registrants_as_its_final_count(spark, sf001):
    loaded = registrants.load_registrants(spark, sf001).toPandas()
    counts = {r.idbatches: r.final_item_count for r in returns.apply_return_counts(spark, sf001).collect()}
    assert loaded.groupby("batch_id").size().to_dict() == counts
    assert loaded["id"].is_unique and loaded["id"].notna().all()


def test_equal_addresses_share_an_id(spark, sf001):
    rows = registrants.registrant_addresses(spark, sf001).toPandas()
    parts = registrants.ADDRESS_PARTS
    assert rows["address_id"].nunique() == len(rows[parts].drop_duplicates()) == len(rows[[*parts, "address_id"]].drop_duplicates())
    assert not (rows[parts] == "").any().any() and rows[parts].notna().any(axis=1).all()


def test_people_are_linked_through_license_or_name_and_birth(spark):
    # made-up people for the test
    rows = [("b", 1, " x1", "Ann", "Alder", "5", "1", "80"), ("a", 9, "X1\t", None, "", "", "", ""),
            ("c", 1, None, "ANN ", "alder", "5", "1", "80"), ("c", 2, "", "Ann", "Alder", "05", "1", "80"),
            ("d", 1, " ", None, None, None, None, None)]
    records = spark.createDataFrame(rows, "source_file string, row_no long, License string, FirstName string, "
                                    "LastName string, DOBmm string, DOBdd string, DOByy string")
    assert {tuple(r) for r in registrants.resolve_registrants_from(records).collect()} == {
        ("a", 9, "a", 9, 3), ("b", 1, "a", 9, 3), ("c", 1, "a", 9, 3), ("c", 2, "c", 2, 1), ("d", 1, "d", 1, 1)}


def test_long_values_are_reported(spark):
    one = {name: "x" for name in registrants.REGISTRANT_COLUMNS} | {"id": 7, "dob_mm": "123"}
    found = registrants.too_long_values(spark.createDataFrame([one])).collect()
    assert [(r.id, r.column_name, r.length, r.width) for r in found] == [(7, "dob_mm", 3, 2)]
