"""Declared schemas of every input and output table.

Nothing is inferred: each reader applies one of these StructTypes, so a file
with a drifted type fails at the scan instead of deep inside a join.
"""

from pyspark.sql import types as T

RAW_DELIVERY = T.StructType(
    [
        T.StructField("import_record_id", T.LongType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_start_date", T.DateType()),
        T.StructField("campaign_end_date", T.DateType()),
        T.StructField("placement", T.StringType()),
        T.StructField("placement_id", T.LongType()),
        T.StructField("placement_start_date", T.DateType()),
        T.StructField("placement_end_date", T.DateType()),
        T.StructField("placement_total_booked_units", T.IntegerType()),
        T.StructField("placement_rate", T.DecimalType(38, 18)),
        T.StructField("placement_cost_structure", T.StringType()),
        T.StructField("ad", T.StringType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("ad_status", T.StringType()),
        T.StructField("site_keyname", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("downloaded_impressions", T.LongType()),
    ]
)

# Columns a delivery row must carry to be loaded; the fact key is the first four.
FACT_KEY = ["ad_id", "placement_id", "campaign_id", "date"]
RAW_DELIVERY_REQUIRED = [
    "import_record_id",
    "advertiser",
    "advertiser_id",
    "campaign",
    "campaign_id",
    "placement_id",
    "placement_rate",
    "ad_id",
    "site_keyname",
    "date",
]

IMPORT_METADATA = T.StructType(
    [
        T.StructField("import_record_id", T.LongType()),
        T.StructField("s3_path", T.StringType()),
        T.StructField("credential", T.StringType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("imported_at", T.TimestampNTZType()),
        T.StructField("date_time_generated", T.StringType()),
        T.StructField("report_time_zone", T.StringType()),
        T.StructField("subaccount_name", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("s3_updated_at", T.TimestampNTZType()),
    ]
)

PLACEMENT_MAPS = T.StructType(
    [
        T.StructField("li_code", T.StringType()),
        T.StructField("creative_rtb_id", T.LongType()),
        T.StructField("date_start", T.DateType()),
        T.StructField("date_end", T.DateType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("campaign_rtb_id", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

# The six columns that identify a mapping and must be present.
MAPPING_KEY = ["li_code", "creative_rtb_id", "date_start", "date_end", "vendor", "vendor_id"]

ALIGNMENT_CONFLICTS = T.StructType(
    [
        T.StructField("li_code", T.StringType()),
        T.StructField("li_code_2", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("date_start", T.DateType()),
        T.StructField("date_end", T.DateType()),
        T.StructField("creative_ids", T.ArrayType(T.LongType())),
        T.StructField("vendor_ids", T.ArrayType(T.StringType())),
    ]
)

REPORT_CALENDAR = T.StructType([T.StructField("report_date", T.DateType())])

DELIVERY_REPORT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("creative_id", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

REPORT_COLUMNS = [f.name for f in DELIVERY_REPORT.fields]
# Report key; creative_id and time_zone compare null-safely.
REPORT_KEY = ["date", "flight_id", "time_zone", "provider", "creative_id"]
# Key on which freshly computed rows meet the owned report rows.
MATCH_KEY = ["flight_id", "date", "creative_id", "time_zone"]

KINESIS = T.StructType(
    [
        T.StructField("partition_key", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("approximate_arrival", T.TimestampNTZType()),
    ]
)

TRIGGER_RECORD = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_source", T.StringType()),
        T.StructField("kinesis", KINESIS),
    ]
)

TRIGGER_EVENTS = T.StructType(
    [
        T.StructField("invocation_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("records", T.ArrayType(TRIGGER_RECORD)),
    ]
)

EXPECTED_COLUMNS = ["date", "li_code", "flight_id", "creative_id", "time_zone", "impressions", "clicks"]

TABLES = {
    "raw_delivery": RAW_DELIVERY,
    "import_metadata": IMPORT_METADATA,
    "placement_maps": PLACEMENT_MAPS,
    "alignment_conflicts": ALIGNMENT_CONFLICTS,
    "report_calendar": REPORT_CALENDAR,
    "delivery_report": DELIVERY_REPORT,
    "trigger_events": TRIGGER_EVENTS,
}
