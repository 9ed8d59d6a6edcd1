"""Registrants: the people on returned forms, their addresses, and who filled in several forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.ids import parse_batch_id
from formledger.functions.text import strip_ws
from formledger.operators.components import connected_components
from formledger.operators.integrity import missing_keys, repeated_keys, union_all
from formledger.operators.joins import skew_safe_join
from formledger.operators.keys import prefix_sums, sequential_ids
from formledger.plans.returns import Returns
from formledger.session import shared_dir
from formledger.sources.sinks import new_version
from formledger.sources.tables import Tables, spread

KEY = ["source_file", "row_no"]

# Registrant column -> sheet column it is taken from.
REGISTRANT_COLUMNS = {
    "citizenship": "Citizenship", "age": "AGE", "dob_mm": "DOBmm", "dob_dd": "DOBdd", "dob_yy": "DOByy",
    "first_name": "FirstName", "middle_name": "MiddleName", "last_name": "LastName", "suffix": "Suffix",
    "home_area_code": "HomeAreaCode", "home_phone": "HomePhone", "race": "Race", "party": "Party",
    "gender": "Gender", "date_signed_mm": "DateSignedmm", "date_signed_dd": "Datesigneddd",
    "date_signed_yy": "Datesignedyy", "mobile_area_code": "MobilePhoneAreaCode", "mobile_phone": "MobilePhone",
    "email_address": "EmailAddress", "volunteer": "Voulnteer", "previous_name": "PreviousName",
    "bad_image": "BadImage",
}

# Characters that the ledger's registrant columns hold.
COLUMN_WIDTHS = {
    "citizenship": 255, "age": 10, "dob_mm": 2, "dob_dd": 2, "dob_yy": 4, "first_name": 255, "middle_name": 255,
    "last_name": 255, "suffix": 64, "home_area_code": 16, "home_phone": 32, "race": 255, "party": 255, "gender": 64,
    "date_signed_mm": 2, "date_signed_dd": 2, "date_signed_yy": 4, "mobile_area_code": 16, "mobile_phone": 32,
    "email_address": 255, "volunteer": 255, "previous_name": 255, "bad_image": 32,
}

# Address type -> the sheet columns of its five parts.
ADDRESS_COLUMNS = {
    "current": ["CurrentStreetAddress1", "CurrentStreetAddress2", "CurrentCity", "CurrentState", "CurrentZip"],
    "mailing": ["MailingAddress1", "MailingAddress2", "MailingCity", "MailingState", "MailingZip"],
    "previous": ["PreviousStreetAddress1", "PreviousStreetAddress2", "PreviousCity", "PreviousState", "PreviousZip"],
}
ADDRESS_PARTS = ["street1", "street2", "city", "state", "zipcode"]


def loaded_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The records that count for each batch: those of the last accepted workbook holding it.

    Adds ``batch_id``; forms keyed twice stay two rows.
    """
    latest = Returns(records, batches).latest_counts().select(
        F.col("set_by").alias("source_file"), "batch_id", F.col("records").alias("_n"))
    named = records.withColumn("batch_id", parse_batch_id(F.col("Batch_ID")))  # takes the place of Batch_ID
    return skew_safe_join(named, latest, ["source_file", "batch_id"], row_id=KEY, weight="_n").drop("_n")


def registrants_from(records: DataFrame, batches: DataFrame) -> DataFrame:
    """One registrant per loaded record, values as keyed.

    A registrant's id is its row number after the highest row numbers of all earlier workbooks,
    so ids need a running sum over workbooks, not a sort of the records.
    """
    rows = records.groupBy("source_file").agg(F.max("row_no").alias("rows"))
    starts = prefix_sums(rows, ["source_file"], "rows", "start").select("source_file", "start", "rows")
    numbered = skew_safe_join(loaded_records(records, batches), starts, ["source_file"], row_id=KEY, weight="rows")
    return numbered.select(
        (F.col("start") + F.col("row_no")).alias("id"), *KEY, "batch_id",
        *[F.col(sheet).alias(name) for name, sheet in REGISTRANT_COLUMNS.items()],
        F.lit(None).cast("int").alias("error_code")).select(
        "id", *KEY, "batch_id", *REGISTRANT_COLUMNS, "error_code")


def too_long_values(registrants: DataFrame) -> DataFrame:
    """Values longer than their ledger column allows: the registrant's id, the column and the length."""
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.length(name).alias("length"), F.lit(width).alias("width"))
                       for name, width in COLUMN_WIDTHS.items()])
    return registrants.select("id", F.inline(values)).filter("length > width")


def registrant_addresses_from(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The current, mailing and previous address of each loaded record; equal addresses share an id.

    Empty cells become NULL and an address without any part gives no row.  Distinct addresses are
    numbered, and the number joins back by a digest, split for an address that very many share.
    """
    def part(column: str, name: str) -> Column:
        return F.when(F.col(column) != "", F.col(column)).alias(name)

    kinds = F.array(*[F.struct(F.lit(kind).alias("address_type"), *map(part, columns, ADDRESS_PARTS))
                      for kind, columns in ADDRESS_COLUMNS.items()])
    rows = loaded_records(records, batches).select(*KEY, F.inline(kinds)).filter(
        F.coalesce(*ADDRESS_PARTS).isNotNull())
    rows = rows.withColumn("_digest", F.sha2(F.to_json(F.struct(*ADDRESS_PARTS)), 256))
    known = sequential_ids(rows.groupBy("_digest").agg(F.count("*").alias("_n")), ["_digest"], "address_id")
    return skew_safe_join(rows, known, ["_digest"], row_id=[*KEY, "address_type"], weight="_n").select(
        *KEY, "address_type", "address_id", *ADDRESS_PARTS)


def resolve_registrants_from(records: DataFrame) -> DataFrame:
    """Group forms of the same person: same license, or same first and last name and date of birth.

    Values are compared without outer white space and in upper case; a blank one agrees with
    nothing.  Licenses and name-and-birth keys are the nodes of a graph, each form that has both
    links its two, so the graph grows with distinct people, not with forms.  Forms are then counted
    per key before keys are grouped to persons.
    """
    def even(column: str) -> Column:
        value = F.upper(strip_ws(F.col(column)))
        return F.when(value != "", value)

    born = F.array(*map(even, ["FirstName", "LastName", "DOBmm", "DOBdd", "DOByy"]))
    forms = records.select(
        *KEY, F.sha2(F.concat(F.lit("license "), even("License")), 256).alias("license"),
        F.when(~F.exists(born, F.isnull), F.sha2(F.to_json(born), 256)).alias("born"))
    links = forms.filter("license is not null or born is not null").select(
        F.coalesce("license", "born").alias("a"), F.coalesce("born", "license").alias("b")).distinct()
    persons = connected_components(links).withColumnRenamed("id", "node")
    keyed = forms.select(*KEY, F.coalesce("license", "born").alias("node"))
    first = F.min(F.struct(*KEY)).alias("first")
    per_node = keyed.filter("node is not null").groupBy("node").agg(F.count("*").alias("n"), first).join(persons, "node")
    per_person = per_node.groupBy("component").agg(F.sum("n").alias("n_forms"), F.min("first").alias("person"))
    found = per_node.select("node", "component", "n").join(per_person, "component").drop("component")
    return skew_safe_join(keyed, found, ["node"], how="left", row_id=KEY, weight="n").select(
        *KEY, F.coalesce("person.source_file", "source_file").alias("person_file"),
        F.coalesce("person.row_no", "row_no").alias("person_row"), F.coalesce("n_forms", F.lit(1)).alias("n_forms"))


def _load(spark: SparkSession, tables: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables)
    return spread(t("keyed_records", *KEY, "received_at", "Batch_ID", *columns)), t("ledger_batches")


def broken_registrants(registrant: DataFrame, address: DataFrame, links: DataFrame, batches: DataFrame) -> DataFrame:
    """Audit the registrant tables for repeated ids and for links that lead nowhere.

    Returns ``rule``, ``source_file``, ``row_no`` and ``address_type`` of the form or address link, and ``n``, the
    stored rows that break the rule there.  Rules: ``repeated_id`` (a registrant's id is on several rows),
    ``no_batch``, ``no_registrant``, ``no_address`` (what a row names is not stored), ``repeated_link``, and
    ``repeated_address`` (a link whose address is stored several times).  Sound tables give no rows.
    """
    def rule(name: str, rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        kind = F.col("address_type") if "address_type" in rows.columns else F.lit(None).cast("string")
        rows = rows.select(F.col(column).cast("long").alias("key"), *KEY, kind.alias("address_type"))
        bad = skew_safe_join(rows, keys, ["key"], how="left_semi", row_id=KEY)
        return bad.groupBy(F.lit(name).alias("rule"), *KEY, "address_type").agg(F.count("*").alias("n"))

    return union_all([
        rule("repeated_id", registrant, "id", repeated_keys(registrant, "id")),
        rule("no_batch", registrant, "batch_id", missing_keys(registrant, "batch_id", batches, "idbatches")),
        rule("no_registrant", links, "registrant_id", missing_keys(links, "registrant_id", registrant, "id")),
        rule("no_address", links, "address_id", missing_keys(links, "address_id", address, "id")),
        rule("repeated_link", links, "id", repeated_keys(links, "id")),
        rule("repeated_address", links, "address_id", repeated_keys(address, "id")),
    ])


def run_registrants_job(spark: SparkSession, tables: str, out_root: str) -> str:
    """Write the registrant, address and registrant_address tables to a new version folder; returns the folder.

    Values longer than their ledger column allows are kept whole and listed in ``too_long``; ``broken`` lists what
    ``broken_registrants`` finds in the written tables.  ``links`` has the address links with the addresses' parts.
    """
    root = f"{out_root.rstrip('/')}/v={new_version()}"
    registrants_from(*_load(spark, tables, *REGISTRANT_COLUMNS.values())).write.parquet(f"{root}/registrant")
    registrant_addresses_from(*_load(spark, tables, *sum(ADDRESS_COLUMNS.values(), []))).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    too_long_values(spark.read.parquet(f"{root}/registrant")).write.parquet(f"{root}/too_long")
    links.select(F.col("address_id").alias("id"), *ADDRESS_PARTS).distinct().write.parquet(f"{root}/address")
    ids = spark.read.parquet(f"{root}/registrant")
    # a registrant has one link of each type
    place = F.array_position(F.array(*map(F.lit, ADDRESS_COLUMNS)), F.col("address_type"))
    links.select(*KEY, "address_type", "address_id").join(ids.select(*KEY, F.col("id").alias("registrant_id")), KEY).select(
        (F.col("registrant_id") * len(ADDRESS_COLUMNS) + place).alias("id"), "registrant_id", "address_id", "address_type",
        *KEY).write.parquet(f"{root}/registrant_address")
    stored = [spark.read.parquet(f"{root}/{name}") for name in ("registrant", "address", "registrant_address")]
    broken_registrants(*stored, Tables(spark, tables)("ledger_batches", "idbatches")).write.parquet(f"{root}/broken")
    return root


def registrants_root(spark: SparkSession) -> str:
    """Where jobs without a folder of their own write: under the session's shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/formledger-registrants"


def load_registrants(spark: SparkSession, tables: str) -> DataFrame:
    """Load every returned form as a registrant, with its addresses, into a new folder."""
    return spark.read.parquet(f"{run_registrants_job(spark, tables, registrants_root(spark))}/registrant")


def registrant_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Load every returned form like ``load_registrants``; returns the addresses of every registrant."""
    return spark.read.parquet(f"{run_registrants_job(spark, tables, registrants_root(spark))}/links")


def resolve_registrants(spark: SparkSession, tables: str) -> DataFrame:
    """The person behind every keyed record, across batches and workbooks."""
    return resolve_registrants_from(spread(Tables(spark, tables)(
        "keyed_records", *KEY, "License", "FirstName", "LastName", "DOBmm", "DOBdd", "DOByy")))
