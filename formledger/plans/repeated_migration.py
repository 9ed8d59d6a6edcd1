"""Migration of a legacy ledger that has changed since it was last migrated.

Users, addresses and links between clients and contacts have no ids in the legacy ledger; the
first migration numbers them.  Numbering them afresh would give most of them other ids as soon as
one row is added.  A repeated migration therefore looks every value up among the ids already
given out, and numbers only what is new, above the highest id ever given.  Each snapshot keeps
these ids in ``user_ids``, ``address_ids`` and ``client_contact_ids``, with those of values that
the ledger no longer holds, so no id is ever given to something else and a value that comes back
gets its old id.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formledger.operators.integrity import union_all
from formledger.operators.keys import sequential_ids
from formledger.plans.migration import ADDRESS_KEY, Migration, write_snapshot
from formledger.session import shared_dir
from formledger.sources.sinks import LedgerStore, new_version


def _same(left: str, right: str, key: list[str]) -> list:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in key]


def carry_ids(values: DataFrame, given: DataFrame, key: list[str], claims: DataFrame | None = None,
              order_by: list[str] | None = None) -> DataFrame:
    """Give each row of ``values`` (unique in ``key``) its id, and keep the ids of values that are gone.

    ``given`` holds ``id`` and ``key`` of every id given out so far.  ``claims`` (``key``, ``id``) names
    values that stand for a value now gone, such as the corrected email of a known contact: they
    take over its id.  An id claimed by several values goes to the first in key order.  Other new
    values are numbered in the order of ``order_by``, by default ``key``.

    Returns ``id``, ``key`` and ``change``: kept, changed, new or gone.  NULLs equal each other.
    """
    shared_dir(values.sparkSession)
    known = (values.alias("v").join(given.alias("g"), _same("v", "g", key), "left")
             .select("v.*", F.col("g.id").alias("id")).checkpoint())
    kept = known.filter("id is not null").select("id", *key, F.lit("kept").alias("change"))
    fresh = known.filter("id is null").drop("id")
    found = [kept]
    if claims is not None:
        free = claims.join(kept.select("id"), "id", "left_anti").join(given.select("id"), "id", "left_semi")
        per_value = (free.alias("c").join(fresh.alias("f"), _same("c", "f", key), "left_semi")
                     .groupBy(*key).agg(F.min("id").alias("id")))
        changed = (per_value.groupBy("id").agg(F.min(F.struct(*key)).alias("first"))
                   .select("id", "first.*", F.lit("changed").alias("change")).checkpoint())
        fresh = fresh.alias("f").join(changed.alias("c"), _same("f", "c", key), "left_anti")
        found.append(changed)
    last = given.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    found.append(sequential_ids(fresh, order_by or key, start=last + 1).select("id", *key, F.lit("new").alias("change")))
    now = union_all(found)
    gone = given.join(now.select("id"), "id", "left_anti").select("id", *key, F.lit("gone").alias("change"))
    return now.unionByName(gone)


def _given(store: LedgerStore, table: str, key: list[str], values: DataFrame) -> DataFrame:
    """Ids given out so far: the newest snapshot's list, or its table where the first migration wrote it."""
    version = store.latest_version(table)
    if version is None:
        return values.select(F.lit(None).cast("long").alias("id"), *key).limit(0)
    ids = f"{table}_ids"
    rows = store.read(ids if store.latest_version(ids) == version else table)
    if "copy" in key and "copy" not in rows.columns:
        rows = _numbered_copies(rows, "id")
    return rows.select("id", *key)


def _numbered_copies(addresses: DataFrame, order: str) -> DataFrame:
    """An address with a NULL part can stand twice, once for billing and once for shipping."""
    return addresses.withColumn("copy", F.row_number().over(Window.partitionBy(*ADDRESS_KEY).orderBy(order)))


def run_repeated_migration_job(m: Migration, store: LedgerStore, as_of: datetime.date | None = None) -> DataFrame:
    """Migrate the ledger ``m`` into a new snapshot in ``store``, keeping the ids of earlier snapshots.

    A user follows its contact: when the name or email of a contact changes and no other contact has
    the old pair, the user keeps its id.  A link between a client and a contact keeps its id when its
    rank changes.  An address is its text: another text is another address.  Without an earlier
    snapshot every id is new, and the tables equal those of the first migration.

    Returns ``table_name``, ``id`` and ``change`` (kept, changed, new, gone) for every id given out.
    """
    version = new_version()
    user, link, address = ["name", "email"], ["client_id", "contact_id", "order"], [*ADDRESS_KEY, "copy"]
    users, links = m.user_values(), m.client_contact_values()
    addresses = _numbered_copies(m.address_values(), "_part")
    given_links = _given(store, "client_contact", link, links)
    earlier = store.read("contact")
    moved = None if earlier is None else (
        m.legacy["ledger_contacts"].select(F.col("idcontacts").alias("contact"), *user)
        .join(earlier.select(F.col("id").alias("contact"), F.col("user_id").alias("id")), "contact").select("id", *user))
    ranked = links.join(given_links.select("id", "client_id", "contact_id"), ["client_id", "contact_id"]).select("id", *link)
    carried = {
        "user": carry_ids(users, _given(store, "user", user, users), user, moved),
        "address": carry_ids(addresses, _given(store, "address", address, addresses), address, order_by=["_part", *ADDRESS_KEY]),
        "client_contact": carry_ids(links, given_links, link, ranked),
    }
    ids = {}
    for table, rows in carried.items():
        store.write(rows, f"{table}_ids", version)
        ids[table] = store.spark.read.parquet(store.path(f"{table}_ids", version))
        m.use_written(table, ids[table].filter("change <> 'gone'").drop("change"))
    m.use_written("address", m.table("address").select(
        "id", "street1", F.lit(None).cast("string").alias("street2"), "city", "state", "zipcode"))
    write_snapshot(m, store, version, as_of, also=[f"{table}_ids" for table in ids])
    return union_all([rows.select(F.lit(table).alias("table_name"), "id", "change") for table, rows in ids.items()])
