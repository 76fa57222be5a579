"""Declared schemas, canonical answer sets and the default risk scorecard.

Document collections are read with a declared schema, never inferred: inference
orders fields by name and widens mixed values, and it needs a full extra pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Shop document collections, as exported (times are still text).
USER_SESSIONS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("pages_visited", T.ArrayType(T.LongType())),
    T.StructField("device", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StringType())),
])

PRICE_CHANGE = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("dttm", T.StringType()),
])

PRODUCT_PRICE_HISTORY = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("price_changes", T.ArrayType(PRICE_CHANGE)),
    T.StructField("currency", T.StringType()),
])

EVENT_LOGS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("details", T.StringType()),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("messages", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

USER_RECOMMENDATIONS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("recommended_products", T.ArrayType(T.LongType())),
    T.StructField("last_updated", T.StringType()),
])

# Older documents spell the author field ``uder_id``; both spellings are declared.
MODERATION_QUEUE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("uder_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("moderation_status", T.StringType()),
    T.StructField("flags", T.ArrayType(T.LongType())),
    T.StructField("submitted_at", T.StringType()),
])

# Older documents spell the count ``resulst_count``; both spellings are declared.
SEARCH_QUERIES = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("filters", T.ArrayType(T.StringType())),
    T.StructField("resulst_count", T.LongType()),
    T.StructField("results_count", T.LongType()),
])

COLLECTIONS: dict[str, T.StructType] = {
    "user_sessions": USER_SESSIONS,
    "product_price_history": PRODUCT_PRICE_HISTORY,
    "event_logs": EVENT_LOGS,
    "support_tickets": SUPPORT_TICKETS,
    "user_recommendations": USER_RECOMMENDATIONS,
    "moderation_queue": MODERATION_QUEUE,
    "search_queries": SEARCH_QUERIES,
}

# The raw survey answer file: its position column, then the 17 text columns as named in the file.
RAW_SURVEY_COLUMNS = [
    "Timestamp", "Gender", "Country", "Occupation", "self_employed", "family_history",
    "treatment", "Days_Indoors", "Growing_Stress", "Changes_Habits", "Mental_Health_History",
    "Mood_Swings", "Coping_Struggles", "Work_Interest", "Social_Weakness",
    "mental_health_interview", "care_options",
]
SURVEY_RESPONSES = T.StructType(
    [T.StructField("line", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_SURVEY_COLUMNS]
)

# The typed staging table, bound by position when read from CSV.
STAGED_SURVEY = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("answer_date", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("self_employed", T.BooleanType()),
    T.StructField("family_history", T.BooleanType()),
    T.StructField("treatment", T.BooleanType()),
    T.StructField("days_indoors", T.StringType()),
    T.StructField("growing_stress", T.StringType()),
    T.StructField("change_habits", T.StringType()),
    T.StructField("mental_health_history", T.StringType()),
    T.StructField("mood_swings", T.StringType()),
    T.StructField("coping_struggles", T.BooleanType()),
    T.StructField("work_interest", T.StringType()),
    T.StructField("social_weakness", T.StringType()),
    T.StructField("mental_health_interview", T.StringType()),
    T.StructField("care_options", T.StringType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_SURVEY.fields]

# Raw file column -> staged column, for the 16 answers (Timestamp becomes answer_date).
RAW_TO_STAGED = {
    "Gender": "gender", "Country": "country", "Occupation": "occupation",
    "self_employed": "self_employed", "family_history": "family_history",
    "treatment": "treatment", "Days_Indoors": "days_indoors",
    "Growing_Stress": "growing_stress", "Changes_Habits": "change_habits",
    "Mental_Health_History": "mental_health_history", "Mood_Swings": "mood_swings",
    "Coping_Struggles": "coping_struggles", "Work_Interest": "work_interest",
    "Social_Weakness": "social_weakness",
    "mental_health_interview": "mental_health_interview", "care_options": "care_options",
}
RAW_FLAG_COLUMNS = ["self_employed", "family_history", "treatment", "Coping_Struggles"]

# Keys used on the message topic: two answers keep the spellings the publisher used.
TOPIC_KEYS = {name: name for name in STAGED_COLUMNS}
TOPIC_KEYS["self_employed"] = "self_employeed"
TOPIC_KEYS["social_weakness"] = "social_weaknes"

# Scored output of the flagship cohort job.
SCORED_COLUMNS = ["id", "answer_date", "gender", "country", "occupation", "self_employed",
                  "predictive_score"]
SCORED_SURVEY = T.StructType(
    [f for f in STAGED_SURVEY.fields if f.name in SCORED_COLUMNS]
    + [T.StructField("predictive_score", T.IntegerType())]
)

# The message topic as a Kafka source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Canonical answer sets of the staged columns (exact text).
YES_NO_MAYBE = ["Yes", "No", "Maybe"]
STAGED_CANONICAL: dict[str, list[str]] = {
    "gender": ["Female", "Male"],
    "occupation": ["Corporate", "Student", "Business", "Housewife", "Others"],
    "days_indoors": ["1-14 days", "15-30 days", "31-60 days", "More than 2 months",
                     "Go out Every day"],
    "growing_stress": YES_NO_MAYBE,
    "change_habits": YES_NO_MAYBE,
    "mental_health_history": YES_NO_MAYBE,
    "mood_swings": ["High", "Medium", "Low"],
    "work_interest": YES_NO_MAYBE,
    "social_weakness": YES_NO_MAYBE,
    "mental_health_interview": YES_NO_MAYBE,
    "care_options": ["Yes", "No", "Not sure"],
}

# Canonical sets of the raw file's columns (Country has none; Timestamp is checked by format).
RAW_CANONICAL: dict[str, list[str]] = {
    "Gender": ["Female", "Male"],
    "Occupation": ["Corporate", "Student", "Business", "Housewife", "Others"],
    "self_employed": ["Yes", "No"],
    "family_history": ["Yes", "No"],
    "treatment": ["Yes", "No"],
    "Days_Indoors": ["1-14 days", "15-30 days", "31-60 days", "More than 2 months",
                     "Go out Every day"],
    "Growing_Stress": YES_NO_MAYBE,
    "Changes_Habits": YES_NO_MAYBE,
    "Mental_Health_History": YES_NO_MAYBE,
    "Mood_Swings": ["High", "Medium", "Low"],
    "Coping_Struggles": ["Yes", "No"],
    "Work_Interest": YES_NO_MAYBE,
    "Social_Weakness": YES_NO_MAYBE,
    "mental_health_interview": YES_NO_MAYBE,
    "care_options": ["Yes", "No", "Not sure"],
}
