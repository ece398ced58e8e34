"""Declared schemas: no table or page shape is ever inferred from a sample."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat study table, one row per exported study record, in column order.
RAW_COLUMNS = [
    ("nct_id", T.StringType()),
    ("org_study_id", T.StringType()),
    ("brief_title", T.StringType()),
    ("official_title", T.StringType()),
    ("overall_status", T.StringType()),
    ("start_date", T.StringType()),
    ("start_date_type", T.StringType()),
    ("primary_completion_date", T.StringType()),
    ("primary_completion_date_type", T.StringType()),
    ("completion_date", T.StringType()),
    ("completion_date_type", T.StringType()),
    ("study_first_posted_date", T.DateType()),
    ("study_type", T.StringType()),
    ("phases", T.StringType()),
    ("primary_purpose", T.StringType()),
    ("enrollment_count", T.LongType()),
    ("enrollment_type", T.StringType()),
    ("lead_sponsor_name", T.StringType()),
    ("lead_sponsor_class", T.StringType()),
    ("conditions", T.StringType()),
    ("keywords", T.StringType()),
    ("brief_summary", T.StringType()),
    ("is_fda_regulated_drug", T.BooleanType()),
    ("is_fda_regulated_device", T.BooleanType()),
    ("locations_count", T.LongType()),
    ("countries", T.StringType()),
    ("intervention_types", T.StringType()),
    ("disposition_events", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# The condition spelling map: a raw spelling and the canonical name it stands for.
CONDITION_MAP_SCHEMA = T.StructType(
    [
        T.StructField("condition_name_raw", T.StringType(), True),
        T.StructField("condition_name_normalized", T.StringType(), True),
    ]
)

# Landed result pages, one row per landed file.
PAGE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page_number", T.IntegerType(), True),
        T.StructField("page_token", T.StringType(), True),
        T.StructField("next_page_token", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# The fields of a result page that the flattening reads. Scalar leaves are
# declared as strings: the JSON reader then returns any scalar as its text,
# so one odd value (a number where text was expected) never voids a page.
_DATE_STRUCT = "struct<date: string, type: string>"
STUDY_DDL = (
    "struct<protocolSection: struct<"
    "identificationModule: struct<nctId: string, orgStudyIdInfo: struct<id: string>,"
    " briefTitle: string, officialTitle: string>,"
    f" statusModule: struct<overallStatus: string, startDateStruct: {_DATE_STRUCT},"
    f" primaryCompletionDateStruct: {_DATE_STRUCT}, completionDateStruct: {_DATE_STRUCT},"
    " studyFirstPostDateStruct: struct<date: string>,"
    " lastUpdatePostDateStruct: struct<date: string>>,"
    " descriptionModule: struct<briefSummary: string>,"
    " designModule: struct<studyType: string, phases: array<string>, primaryPurpose: string,"
    " enrollmentInfo: struct<count: string, type: string>>,"
    " sponsorCollaboratorsModule: struct<leadSponsor: struct<name: string, class: string>>,"
    " oversightModule: struct<isFdaRegulatedDrug: string, isFdaRegulatedDevice: string>,"
    " conditionsModule: struct<conditions: array<string>, keywords: array<string>>,"
    " contactsLocationsModule: struct<locations: array<struct<country: string>>>,"
    " armsInterventionsModule: struct<interventions: array<struct<type: string>>>,"
    " dispositionEventsModule: struct<dispositionEvents: array<struct<"
    "dispositionTypeCode: string, dispositionDescription: string, dispositionDate: string>>>"
    ">>"
)
PAGE_FIELDS_DDL = f"studies array<{STUDY_DDL}>, totalCount bigint, nextPageToken string"
PAGE_DDL = f"struct<studies: array<{STUDY_DDL}>, totalCount: bigint, nextPageToken: string>"

# Disposition events as carried in the flat table's JSON text.
DISPOSITION_DDL = (
    "array<struct<disposition_type_code: string, disposition_description: string,"
    " disposition_date: string>>"
)
