"""Fixed schemas of the portfolio tables.  Tables are read with these, never inferred."""

from pyspark.sql import types as T

PROPERTIES_SCHEMA = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("unit_count", T.LongType()),
    T.StructField("onboarding_date", T.DateType()),
    T.StructField("property_manager_name", T.StringType()),
])

LEASES_SCHEMA = T.StructType([
    T.StructField("resident_id", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("lease_start_date", T.DateType()),
    T.StructField("lease_end_date", T.DateType()),
    T.StructField("move_out_date", T.DateType()),
    T.StructField("rent_amount", T.LongType()),
])

ENROLLMENTS_SCHEMA = T.StructType([
    T.StructField("enrollment_id", T.StringType()),
    T.StructField("resident_id", T.StringType()),
    T.StructField("benefit_type", T.StringType()),
    T.StructField("enrollment_date", T.DateType()),
    T.StructField("activation_date", T.DateType()),
    T.StructField("cancellation_date", T.DateType()),
    T.StructField("monthly_fee", T.LongType()),
])

RENEWALS_SCHEMA = T.StructType([
    T.StructField("renewal_id", T.LongType()),
    T.StructField("resident_id", T.StringType()),
    T.StructField("signed_date", T.DateType()),
    T.StructField("term_start_date", T.DateType()),
    T.StructField("term_end_date", T.DateType()),
    T.StructField("rent_amount", T.LongType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Header line of a lease CSV export, and its columns in order.
LEASE_CSV_HEADER = "resident_id,property_id,lease_start_date,lease_end_date,move_out_date,rent_amount"
PROPERTY_COLUMNS = [f.name for f in PROPERTIES_SCHEMA.fields]
LEASE_COLUMNS = [f.name for f in LEASES_SCHEMA.fields]
ENROLLMENT_COLUMNS = [f.name for f in ENROLLMENTS_SCHEMA.fields]
RENEWAL_COLUMNS = [f.name for f in RENEWALS_SCHEMA.fields]
