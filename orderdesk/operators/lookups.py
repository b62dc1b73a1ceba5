"""Customer and company lookups over keyless document collections.

The collections enforce no key, so each is first reduced to one row per
key: the first document by name then company id (ascending, nulls last)
for customers and the first company name for companies.  Secrets
(login, password, card lists) are never selected, so they never leave the
scan.  The company collection is a small catalogue; its size is checked
before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdesk.operators.skew import lookup_join

#: Most catalogue rows broadcast to every task; a larger catalogue is
#: joined by shuffle (and adaptive execution may still broadcast it).
MAX_BROADCAST_ROWS = 1_000_000


def _first_nulls_last(*cols: str) -> Column:
    """Struct whose minimum is the first row by ``cols`` ascending, nulls last."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def customer_dim(customers: DataFrame) -> DataFrame:
    """One row per ``user_id``: ``customer_name``, ``company_id``, ``documents``, ``conflicting``."""
    pick = _first_nulls_last("name", "company_id")
    both = F.struct(F.coalesce("name", F.lit("")), F.col("name").isNull(),
                    F.coalesce("company_id", F.lit(0)), F.col("company_id").isNull())
    return (customers.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(pick).alias("_first"),
                 F.count(F.lit(1)).alias("documents"),
                 (F.min(both) != F.max(both)).alias("conflicting"))
            .select("user_id", F.col("_first.name").alias("customer_name"),
                    F.col("_first.company_id").alias("company_id"), "documents", "conflicting"))


def company_dim(customer_companies: DataFrame) -> DataFrame:
    """One row per ``company_id``: first ``company_name``, ``documents``, ``names``."""
    pick = _first_nulls_last("company_name")
    return (customer_companies.where(F.col("company_id").isNotNull())
            .groupBy("company_id")
            .agg(F.min(pick).alias("_first"),
                 F.count(F.lit(1)).alias("documents"),
                 F.count_distinct("company_name").alias("names"))
            .select("company_id", F.col("_first.company_name").alias("company_name"), "documents", "names"))


def lookup_customers(rows: DataFrame, customers: DataFrame, counts_from: DataFrame | None = None) -> DataFrame:
    """Adds ``customer_name`` and ``company_id`` by exact ``customer_id`` match.

    A miss or a null ``customer_id`` gives nulls.  One customer may own a
    large share of all orders, so hot customers are salted
    (:func:`orderdesk.operators.skew.lookup_join`); ``counts_from`` is a
    cheap source of ``customer_id`` values to find them in.
    """
    dim = customer_dim(customers).select(F.col("user_id").alias("customer_id"), "customer_name", "company_id")
    return lookup_join(rows, dim, "customer_id", "left", counts_from=counts_from)


def lookup_customers_of_few(rows: DataFrame, customers: DataFrame, few: DataFrame) -> DataFrame:
    """:func:`lookup_customers` for the rows of a few orders (a page).

    ``few`` is a small local relation holding those orders' ``customer_id``
    values; they become a literal ``IN`` filter on the document scan, so
    only their documents are reduced to one per key.
    """
    wanted = sorted({r.customer_id for r in few.select("customer_id").collect() if r.customer_id is not None})
    dim = customer_dim(customers.where(F.col("user_id").isin(wanted)))
    dim = dim.select(F.col("user_id").alias("customer_id"), "customer_name", "company_id")
    return rows.join(F.broadcast(dim), "customer_id", "left")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, stopping past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_companies(rows: DataFrame, customer_companies: DataFrame) -> DataFrame:
    """Adds ``customer_company`` by ``company_id``.

    The company catalogue is small by nature; its raw row count (an upper
    bound of the one-per-key table) is checked before it is broadcast, and
    a larger catalogue is joined by shuffle instead.
    """
    dim = company_dim(customer_companies).select("company_id", F.col("company_name").alias("customer_company"))
    if fits_broadcast(customer_companies):
        dim = F.broadcast(dim)
    return rows.join(dim, "company_id", "left")
