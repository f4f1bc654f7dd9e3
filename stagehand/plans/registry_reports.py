"""Reports over the curated registry and its analysis copy.

Each function reads the tables it needs from a warehouse folder and returns a
lazy DataFrame. Aggregations use partial (map-side) aggregation so a hot key or
value is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.operators.components import connected_components
from stagehand.schemas import CURATED_COLUMNS, KEY
from stagehand.sources.tables import read_table

# Expected entity_type for each business_type_slug.
EXPECTED_ENTITY_TYPE = {
    "private-company": "company",
    "public-company": "company",
    "business-name": "business_name",
    "sole-proprietorship": "business_name",
    "limited-liability-partnership": "partnership",
    "foreign-company": "foreign_company",
    "cooperative-society": "cooperative",
}

_WS_TRIM = r"^\s+|\s+$"


def strip_ws(c):
    """Trim all white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, _WS_TRIM, "")


def normal_email():
    """The e-mail address without outer white space and in lower case."""
    return F.lower(strip_ws(F.col("email")))


def registry(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "registry").select(*CURATED_COLUMNS)


def registered_after(curated: DataFrame, date: str = "2020-01-01") -> DataFrame:
    """Rows registered strictly after ``date``, as the documented example query writes it."""
    return curated.where(F.col("registration_date") > F.lit(date).cast("date"))


def registered_after_2020(spark: SparkSession, warehouse: str) -> DataFrame:
    """Businesses with a registration date after 2020-01-01; no row limit."""
    return registered_after(registry(spark, warehouse), "2020-01-01")


def updated_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Curated rows changed at least once since they were inserted."""
    return registry(spark, warehouse).where(F.col("updated_at").isNotNull())


def registry_status_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Businesses per (status, business type) with verification and contact coverage."""
    r = registry(spark, warehouse)
    return r.groupBy("status", "business_type_slug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("verified"), 1)).alias("n_verified"),
        F.count(F.when(~F.col("verified"), 1)).alias("n_unverified"),
        F.count(F.when(F.col("verified").isNull(), 1)).alias("n_verified_null"),
        F.count("email").alias("n_email"),
        F.count("phone_number").alias("n_phone"),
    )


def registrations_by_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Registrations per calendar year, active ones and distinct keys."""
    r = registry(spark, warehouse)
    return (
        r.groupBy(F.year("registration_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("status") == "active", 1)).alias("n_active"),
            F.countDistinct(KEY).alias("n_distinct_keys"),
        )
    )


def dataset_distribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Share of curated rows contributed by each source dataset.

    The total comes from a window over the already aggregated rows, one per
    dataset, so only that small result meets in one partition.
    """
    r = registry(spark, warehouse)
    per = r.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("entity_type").alias("n_entity_types"),
    )
    total = F.sum("n_rows").over(Window.partitionBy())
    return per.select(
        "dataset_id",
        "n_rows",
        (F.col("n_rows") / total).cast("double").alias("share"),
        "n_entity_types",
    )


def email_domain_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """E-mail domains (text after the last '@', trimmed, lower case) by rows and businesses."""
    r = registry(spark, warehouse).where(F.col("email").contains("@"))
    domain = F.lower(strip_ws(F.substring_index("email", "@", -1)))
    return r.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(KEY).alias("n_businesses")
    )


def recent_updates(curated: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recently updated rows with their rank.

    Planned as a distributed top-k (each partition keeps its best ``k``), so only
    ``k`` rows per partition are merged; ranks are assigned over those ``k``.
    """
    order = [
        F.col("updated_at").desc(),
        F.col(KEY).asc(),
        F.col("name").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in CURATED_COLUMNS if c not in (KEY, "name", "updated_at")]
    top = curated.where(F.col("updated_at").isNotNull()).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *CURATED_COLUMNS)


def recent_updates_top50(spark: SparkSession, warehouse: str, k: int = 50) -> DataFrame:
    """The 50 most recently updated businesses, ranked."""
    return recent_updates(registry(spark, warehouse), k)


def entity_type_mismatches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows whose entity_type is null or differs from the one expected for their business type."""
    mapping = F.create_map(*[F.lit(x) for kv in EXPECTED_ENTITY_TYPE.items() for x in kv])
    r = registry(spark, warehouse)
    expected = F.try_element_at(mapping, F.col("business_type_slug"))
    return r.where(
        expected.isNotNull() & (F.col("entity_type").isNull() | (F.col("entity_type") != expected))
    ).select(KEY, "business_type_slug", "entity_type")


def contact_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Normalised e-mail addresses used by two or more distinct registration numbers."""
    used = registry(spark, warehouse).select(normal_email().alias("email"), KEY).where("email != ''")
    numbers = used.groupBy("email").agg(F.array_sort(F.collect_set(KEY)).alias("registration_numbers"))
    return numbers.select("email", F.size("registration_numbers").cast("bigint").alias("n_businesses"), "registration_numbers").where(
        "n_businesses >= 2"
    )


def linked(curated: DataFrame) -> DataFrame:
    """``(registration_number, group_id, group_size)`` of businesses connected through shared contacts.

    Businesses and contacts are the nodes of one graph, with a link for each use of a
    contact. A contact of many businesses therefore adds a link for each, not for each
    pair. Nodes of businesses sort before those of contacts, so a group is named by its
    smallest registration number.
    """
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    contact = F.explode(F.array(F.struct(F.lit("1 email ").alias("kind"), normal_email().alias("at")),
                                F.struct(F.lit("1 phone ").alias("kind"), phone.alias("at"))))
    uses = curated.where(F.col(KEY).isNotNull()).select(KEY, contact.alias("c")).where("c.at != ''")
    links = uses.select(F.concat(F.lit("0 "), KEY).alias("a"), F.concat("c.kind", "c.at").alias("b"))
    business = connected_components(links).where("startswith(node, '0')").select(
        F.expr("substring(node, 3)").alias(KEY), F.expr("substring(component, 3)").alias("group_id")
    )
    sizes = business.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return business.join(sizes, "group_id").select(KEY, "group_id", "group_size")


def linked_businesses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Networks of businesses that share e-mail addresses or phone numbers, directly or through others."""
    return linked(registry(spark, warehouse))


def key_violations(curated: DataFrame, table_name: str) -> DataFrame:
    """Registration numbers held by two or more rows, with their distinct-row count.

    Repeated keys are rare, so only the key column is shuffled to find them;
    the full rows of those keys are then fetched with a semi join (broadcast by
    adaptive execution when the repeated keys are few) and counted.
    """
    repeated = curated.groupBy(KEY).count().where(F.col("count") >= 2).select(KEY)
    rows = curated.join(repeated, KEY, "left_semi")
    distinct_rows = rows.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy(KEY).agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).select(F.lit(table_name).alias("table_name"), KEY, "n_rows", "n_distinct")


def registry_key_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Informational primary-key check of the curated and analysis tables."""
    a = key_violations(registry(spark, warehouse), "registry")
    b = key_violations(read_table(spark, warehouse, "registry_analysis").select(*CURATED_COLUMNS), "registry_analysis")
    return a.unionByName(b)


def reconcile(curated: DataFrame, analysis: DataFrame) -> DataFrame:
    """Key-by-key comparison of two tables' sets of distinct rows.

    Distinct rows are found by grouping on all columns (nulls group together);
    a row present in only one table marks its key as differing. Both steps are
    aggregations with map-side combining, so a hot key is reduced before its
    shuffle.
    """
    tagged = curated.select(*CURATED_COLUMNS, F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b")).unionByName(
        analysis.select(*CURATED_COLUMNS, F.lit(0).alias("_in_a"), F.lit(1).alias("_in_b"))
    )
    per_row = tagged.groupBy(*CURATED_COLUMNS).agg(F.sum("_in_a").alias("na"), F.sum("_in_b").alias("nb"))
    per_key = per_row.groupBy(KEY).agg(
        F.sum("na").alias("n_registry"),
        F.sum("nb").alias("n_analysis"),
        F.max(((F.col("na") == 0) | (F.col("nb") == 0)).cast("int")).alias("_one_sided"),
    )
    state = (
        F.when(F.col("n_analysis") == 0, "missing_in_analysis")
        .when(F.col("n_registry") == 0, "orphan")
        .when(F.col("_one_sided") == 1, "differs")
        .otherwise("same")
    )
    return per_key.select(KEY, state.alias("state"), "n_registry", "n_analysis")


def analysis_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Missing, orphaned, differing and identical businesses between curated and analysis."""
    return reconcile(
        registry(spark, warehouse), read_table(spark, warehouse, "registry_analysis").select(*CURATED_COLUMNS)
    )


# Plain SQL (DuckDB dialect) stating what the reports below compute, over the tables as views.

REGISTERED_AFTER_2020_SQL = """
SELECT * FROM registry WHERE registration_date > DATE '2020-01-01'
"""

UPDATED_ROWS_SQL = """
SELECT * FROM registry WHERE updated_at IS NOT NULL
"""

REGISTRY_STATUS_SUMMARY_SQL = """
SELECT status, business_type_slug, count(*) AS n_rows,
       count(*) FILTER (WHERE verified) AS n_verified,
       count(*) FILTER (WHERE NOT verified) AS n_unverified,
       count(*) FILTER (WHERE verified IS NULL) AS n_verified_null,
       count(email) AS n_email, count(phone_number) AS n_phone
FROM registry GROUP BY status, business_type_slug
"""

REGISTRATIONS_BY_YEAR_SQL = """
SELECT CAST(year(registration_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'active') AS n_active,
       count(DISTINCT registration_number) AS n_distinct_keys
FROM registry GROUP BY 1
"""

DATASET_DISTRIBUTION_SQL = """
SELECT dataset_id, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM registry)::DOUBLE AS share,
       count(DISTINCT entity_type) AS n_entity_types
FROM registry GROUP BY dataset_id
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(trim(split_part(email, '@', -1))) AS domain, count(*) AS n_rows,
       count(DISTINCT registration_number) AS n_businesses
FROM registry WHERE email LIKE '%@%' GROUP BY 1
"""
