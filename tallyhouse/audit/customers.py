"""Entity resolution for customer accounts that belong to the same buyer."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_aggregate


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared email, mobile phone or tax number.

    The group id is the lowest account id in the group. Accounts that share a contact value are linked only to
    the lowest id among them, which avoids generating all pairs when millions of accounts share one value.
    """
    contacts = _normalize_contacts(customers)
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("id").alias("first_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        join_aggregate(contacts, shared_contacts, ["kind", "contact"]).select(
            "id", "first_id"
        )
    )

    customer_groups = (
        customers.select(col("id").alias("customer_nk"))
        .join(
            components.withColumnRenamed("node", "customer_nk"), "customer_nk", "left"
        )
        .select("customer_nk", coalesce("component", "customer_nk").alias("group_id"))
    )
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return join_aggregate(customer_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def _normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per account and normalized contact value, dropping empty and all-zero values."""
    normalized = array(
        translate(trim("email"), ascii_uppercase, ascii_lowercase),
        regexp_replace("mobilephone", "[^0-9]", ""),
        regexp_replace("npwpno", "[^0-9]", ""),
    )
    return customers.select(
        "id", posexplode(normalized).alias("kind", "contact")
    ).filter(col("contact").rlike("[^0]"))
