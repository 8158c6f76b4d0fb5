"""Schemas for the request log and the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

# The 15 fields of a request log: seven from the gateway, six from enrichment and two derived.
LOG_SCHEMA = (
    StructType()
    .add("timestamp", TimestampType(), nullable=False)
    .add("user_id", StringType(), nullable=False)
    .add("cost", DoubleType(), nullable=False)
    .add("model", StringType(), nullable=False)
    .add("user_agent", StringType())
    .add("input_tokens", IntegerType(), nullable=False)
    .add("output_tokens", IntegerType(), nullable=False)
    .add("query_text", StringType())
    .add("response_text", StringType())
    .add("query_category", StringType())
    .add("latency_ms", IntegerType())
    .add("status", StringType())
    .add("quality_score", DoubleType())
    .add("total_tokens", IntegerType())
    .add("cost_per_1k_tokens", DoubleType())
)
LOG_FIELDS = tuple(LOG_SCHEMA.names)
BASE_FIELDS = LOG_FIELDS[:7]
OUTCOME_FIELDS = ("latency_ms", "status", "quality_score")
REQUIRED_FIELDS = tuple(field.name for field in LOG_SCHEMA if not field.nullable)

TABLE_SCHEMAS = {
    "request_logs": """
        request_id bigint, timestamp timestamp, user_id string, cost double, model string,
        user_agent string, input_tokens int, output_tokens int, query_text string,
        response_text string, query_category string, latency_ms int, status string,
        quality_score double""",
    "raw_logs": """
        entry_id bigint, request_id bigint, logged_at timestamp, data_timestamp string,
        data_user_id string, data_cost double, data_model string, data_user_agent string,
        data_input_tokens int, data_output_tokens int, data_endpoint string""",
    "request_telemetry": """
        report_id bigint, request_id bigint, reported_at timestamp, latency_ms int,
        status string, quality_score double""",
    "log_records": "record_id bigint, body string",
    "prompt_pool": "query_id bigint, query_text string, query_category string, source string",
    "prompt_templates": "template_id bigint, category string, template_text string",
    "slot_values": "value_id bigint, slot string, slot_value string",
    "model_trials": """
        trial_id bigint, request_id bigint, model string, output_tokens int, cost double,
        status string, quality_score double""",
}
