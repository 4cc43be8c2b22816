"""Schemas, column orders and category vocabularies of the engagement data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 text columns of the engagement source table, in source order.
SOURCE_COLUMNS = [
    "project_id", "engagement_id", "customer_id", "customer_name", "engagement_date",
    "revenue", "revenue_usd", "service", "sub_service", "engagement_type",
    "employee_count", "comments", "project_ref", "engagement_reference",
    "client_revenue", "service_type", "detailed_sub_service",
]
SYNC_STAMP = "_synced_at"
KEY = ["project_id", "engagement_id"]
UUID_COLUMNS = ["project_id", "engagement_id", "project_ref"]
MONEY_COLUMNS = ["revenue", "revenue_usd", "client_revenue"]
CATEGORY_COLUMNS = ["service", "sub_service", "engagement_type", "service_type", "detailed_sub_service"]

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])
LANDING_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField(SYNC_STAMP, T.TimestampType())])
STAGED_SCHEMA = SOURCE_SCHEMA

MONEY_TYPE = T.DecimalType(12, 2)
SUM_TYPE = T.DecimalType(22, 2)

# Typed columns of the cleaned model and the fact table, in model order.
CLEANED_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("engagement_id", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("comments", T.StringType()),
    T.StructField("project_ref", T.StringType()),
    T.StructField("engagement_reference", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("engagement_date", T.DateType()),
    T.StructField("employee_count", T.IntegerType()),
    T.StructField("revenue", MONEY_TYPE),
    T.StructField("revenue_usd", MONEY_TYPE),
    T.StructField("client_revenue", MONEY_TYPE),
    T.StructField("service", T.StringType()),
    T.StructField("sub_service", T.StringType()),
    T.StructField("engagement_type", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("detailed_sub_service", T.StringType()),
])
FACT_SCHEMA = CLEANED_SCHEMA
CLEANED_COLUMNS = CLEANED_SCHEMA.fieldNames()

ESTIMATE_TYPE = T.DecimalType(38, 10)

# The project dimension, one row per project version, in declared order.
DIM_PROJECT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("staffing_version", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("internal_description", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("project_service_id", T.IntegerType()),
    T.StructField("service", T.StringType()),
    T.StructField("sub_service", T.StringType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("team_type", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("cpm", T.StringType()),
    T.StructField("cpm_id", T.StringType()),
    T.StructField("dim_cpm_id", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("rate", ESTIMATE_TYPE),
    T.StructField("discount", ESTIMATE_TYPE),
    T.StructField("min_estimate", ESTIMATE_TYPE),
    T.StructField("max_estimate", ESTIMATE_TYPE),
    T.StructField("sp_estimate", ESTIMATE_TYPE),
    T.StructField("pm_estimate", ESTIMATE_TYPE),
    T.StructField("ad_estimate", ESTIMATE_TYPE),
    T.StructField("delivery", T.StringType()),
    T.StructField("is_critical_delivery", T.BooleanType()),
    T.StructField("is_critical_delivery_success", T.BooleanType()),
    T.StructField("is_submitted_from_internal", T.BooleanType()),
    T.StructField("is_created_with_deliverables", T.BooleanType()),
    T.StructField("is_project_ai_enabled", T.BooleanType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("date_project_created", T.TimestampNTZType()),
    T.StructField("date_project_submitted", T.TimestampNTZType()),
    T.StructField("date_project_deadline", T.TimestampNTZType()),
    T.StructField("date_project_grabbed", T.TimestampNTZType()),
    T.StructField("date_project_started", T.TimestampNTZType()),
    T.StructField("date_project_ended", T.TimestampNTZType()),
    T.StructField("date_project_updated", T.TimestampNTZType()),
    T.StructField("source_app", T.StringType()),
])
DIM_UUID_COLUMNS = ["id", "project_id", "team_id", "cpm_id", "dim_cpm_id"]

# Dimension columns whose names clash with fact columns, and the mart names they take.
DIM_RENAMES = {
    "id": "dim_project_id",
    "customer_id": "dim_customer_id",
    "service": "dim_service",
    "sub_service": "dim_sub_service",
}

# Column order of the wide engagement mart (17 fact columns and 42 dimension columns).
MART_COLUMNS = [
    "project_id", "engagement_id", "customer_id", "project_ref", "engagement_reference",
    "dim_customer_id", "project_service_id", "product_id", "team_id", "cpm_id", "dim_cpm_id",
    "dim_project_id", "customer_name", "service", "sub_service", "dim_service", "dim_sub_service",
    "service_type", "detailed_sub_service", "engagement_type", "folder", "status", "name",
    "staffing_version", "product", "team", "team_type", "quality", "delivery", "source_app",
    "comments", "description", "internal_description", "cpm",
    "is_critical_delivery", "is_critical_delivery_success", "is_submitted_from_internal",
    "is_created_with_deliverables", "is_project_ai_enabled",
    "employee_count", "client_revenue", "revenue", "revenue_usd", "rate", "discount",
    "min_estimate", "max_estimate", "sp_estimate", "pm_estimate", "ad_estimate",
    "engagement_date", "timezone", "date_project_created", "date_project_submitted",
    "date_project_deadline", "date_project_grabbed", "date_project_started",
    "date_project_ended", "date_project_updated",
]


def mart_schema() -> T.StructType:
    """The mart's declared schema, built from the fact and dimension types."""
    types = {f.name: f.dataType for f in CLEANED_SCHEMA.fields}
    for field in DIM_PROJECT_SCHEMA.fields:
        if field.name == "project_id":
            continue
        types[DIM_RENAMES.get(field.name, field.name)] = field.dataType
    return T.StructType([T.StructField(c, types[c]) for c in MART_COLUMNS])


# Category vocabularies, each in repair order (the first close match wins).
SERVICE_CATEGORIES = ["Consulting", "Design", "Development", "Support"]
SUB_SERVICE_CATEGORIES = ["Backend", "Frontend", "UX/UI", "Customer Service", "Strategy"]
ENGAGEMENT_TYPE_CATEGORIES = ["Recurring", "One-time", "New"]

DEFAULT_VOCABULARIES = {
    "service_categories": SERVICE_CATEGORIES,
    "sub_service_categories": SUB_SERVICE_CATEGORIES,
    "engagement_type_categories": ENGAGEMENT_TYPE_CATEGORIES,
}

# Which vocabulary each category column is repaired and checked against.
CATEGORY_VOCABULARY_OF = {
    "service": "service_categories",
    "sub_service": "sub_service_categories",
    "engagement_type": "engagement_type_categories",
    "service_type": "service_categories",
    "detailed_sub_service": "sub_service_categories",
}


def column_vocabularies(vocabularies: dict[str, list[str]] | None = None) -> dict[str, list[str]]:
    """Map each category column to its ordered category list."""
    vocabularies = vocabularies or DEFAULT_VOCABULARIES
    return {col: list(vocabularies[name]) for col, name in CATEGORY_VOCABULARY_OF.items()}
