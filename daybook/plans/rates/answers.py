"""Parse and validate rate service responses, such as ``{"date": "2025-10-24", "rates": {"EUR": 0.86}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import parse_date
from daybook.functions.values import is_true
from daybook.operators.joins import lookup_join
from daybook.operators.reduce import latest_per_key
from daybook.sources.rate_lake import (
    LAKE_COLUMNS,
    REQUEST_KEYS,
    has_valid_partition_value,
)
from daybook.sources.rate_service import FIRST_ERROR_STATUS
from daybook.sources.scratch import materialize

# Under this schema the rates are null unless all are numbers or nulls, and the date is null only if absent.
BODY_SCHEMA = "date variant, rates map<string, double>"

# Reads every value as a string. Used to diagnose why a field parsed as null under BODY_SCHEMA.
_LENIENT_SCHEMA = "date string, rates map<string, string>"

# A body followed by its sentinel. `flawed` is the corrupt record column, null unless there was a parse error.
_MARKED_SCHEMA = "items array<struct<date: variant, rates: map<string, double>, end_mark: bigint>>, flawed string"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RECENCY_ORDER = ["fetched_at", "response_id"]


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. The result is never null.

    Spark's parser ignores trailing content after the first value and continues past errors inside requested
    fields. To detect both, the text is wrapped in an array ending in a sentinel, and only that field is requested.
    """
    return _is_object_with_sentinel(
        F.from_json(
            _wrap_with_sentinel(text), "array<struct<end_mark: bigint>>", _STANDARD_JSON
        ),
        text,
    )


def decode(responses: DataFrame) -> DataFrame:
    """Parse each response, adding ``rate_date``, ``rates`` and a rejection ``reason`` (null if valid).

    The rate date comes from the body, falling back to the logical date if the field is absent. The body's base
    currency and any other fields are ignored. For duplicate fields, the last value is used.

    A typical body is parsed once. Only those with a parse error, no date or duplicate ``rates`` are reparsed.
    """

    def parse_lenient(text: Column | str) -> Column:
        return F.from_json(text, _LENIENT_SCHEMA, _STANDARD_JSON)

    last_rates = F.col("_last_rates")
    raw_date = F.col("_document.date")
    reparsed = F.from_json(last_rates, BODY_SCHEMA, _STANDARD_JSON)
    rates = F.when(last_rates.isNull(), F.col("_document.rates")).otherwise(
        reparsed["rates"]
    )
    has_entries = F.size(parse_lenient(F.coalesce(last_rates, "body"))["rates"]) > 0
    date_text = F.when(raw_date.isNull(), parse_lenient("body")["date"]).otherwise(
        raw_date.cast("string")
    )
    body_date = parse_date(raw_date.cast("string"))
    reason = (
        F.when(F.isnull("http_status"), "timeout")
        .when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(F.isnull("_flawless") & ~is_json_object(F.col("body")), "bad_json")
        .when(
            ~is_true(F.size(rates) > 0),
            F.when(has_entries, "bad_rate").otherwise("no_rates"),
        )
        .when(date_text.isNotNull() & body_date.isNull(), "bad_date")
    )
    rate_date = F.when(raw_date.isNull(), F.col("logical_date")).otherwise(body_date)
    document = F.coalesce("_flawless", F.from_json("body", BODY_SCHEMA, _STANDARD_JSON))
    temp_cols = {
        "_document": document,
        "_last_rates": _extract_last_rates(F.col("body")),
    }
    output_cols = {
        "reason": reason,
        "rate_date": rate_date,
        "rates": F.map_entries(rates),
    }
    return (
        _with_strict_parse(responses)
        .withColumns(temp_cols)
        .withColumns(output_cols)
        .drop("_flawless", *temp_cols)
    )


def reject_invalid_partition_values(decoded: DataFrame) -> DataFrame:
    """Reject otherwise valid responses whose base is not a valid partition value, so they don't block the rest."""
    reason = F.coalesce(
        "reason", F.when(~has_valid_partition_value(), "unwritable_base")
    )
    return decoded.withColumns(
        {"reason": reason, "rates": F.when(has_valid_partition_value(), F.col("rates"))}
    )


def is_valid_response() -> Column:
    """Check whether a decoded response passed validation."""
    return F.isnull("reason")


def keep_quarantine_bodies(decoded: DataFrame) -> DataFrame:
    """Keep the raw body of invalid responses for quarantine, and set it to null for valid ones."""
    return decoded.withColumn("body", F.when(~is_valid_response(), F.col("body")))


def select_best_responses(decoded: DataFrame) -> DataFrame:
    """Select the latest valid response per base and date, or else the latest invalid one with null ``rates``.

    ``rates`` is an array of ``(currency_code, rate)``, deduplicated by keeping the last rate for each code.
    """

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("currency_code"),
            index.alias("index"),
            entry["value"].alias("rate"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["currency_code"].eqNullSafe(
            F.get("rates", index + 1)["currency_code"]
        )

    responses = decoded.select(
        *REQUEST_KEYS, *RECENCY_ORDER, "reason", "rate_date", "rates"
    )
    return (
        latest_per_key(responses, REQUEST_KEYS, [is_valid_response(), *RECENCY_ORDER])
        .withColumn(
            "rates",
            F.when(
                is_valid_response(),
                F.sort_array(F.transform("rates", to_indexed_entry)),
            ),
        )
        .withColumn(
            "rates",
            F.transform(
                F.filter("rates", is_last_occurrence),
                lambda entry: entry.dropFields("index"),
            ),
        )
    )


def to_rate_rows(responses: DataFrame) -> DataFrame:
    """Explode the output of :func:`select_best_responses` into rows with the lake's schema."""
    return responses.select(*REQUEST_KEYS, "rate_date", F.inline("rates")).select(
        *LAKE_COLUMNS
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses with their raw body and rejection ``reason``.

    ``recovered`` is true if any response for the same base and date, earlier or later, is valid.
    """
    decoded = materialize(
        keep_quarantine_bodies(decode(responses)).select(*responses.columns, "reason"),
        "verdicts",
    )
    successful_keys = (
        decoded.filter(is_valid_response())
        .select(*REQUEST_KEYS, F.lit(True).alias("recovered"))
        .distinct()
    )
    return lookup_join(
        decoded.filter(~is_valid_response()), successful_keys, REQUEST_KEYS
    ).fillna(False, "recovered")


def summarize_service_health(responses: DataFrame) -> DataFrame:
    """Summarize calls, retries, failures by type and success rate for each fetch date."""
    calls = decode(responses).groupBy(
        F.to_date("fetched_at").alias("fetch_date"), "reason"
    )
    calls = calls.agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
    )

    def count_calls_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_calls")).otherwise(0))

    reason = F.col("reason")
    return calls.groupBy("fetch_date").agg(
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_retries").alias("n_retries"),
        count_calls_if(reason == "timeout").alias("n_timeouts"),
        count_calls_if(reason == "http_error").alias("n_http_errors"),
        count_calls_if(~reason.isin("timeout", "http_error")).alias("n_bad_bodies"),
        (count_calls_if(is_valid_response()) / F.sum("n_calls")).alias("good_share"),
    )


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array ending in a sentinel, which holds the text's hash so the text cannot spoof it."""
    return F.concat(
        F.lit("["),
        text,
        F.lit(',{"end_mark":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )


def _is_object_with_sentinel(items: Column, text: Column) -> Column:
    """Check whether ``items``, parsed from :func:`_wrap_with_sentinel`, is one object followed by the sentinel."""
    ends_with_sentinel = F.get(items, 1)["end_mark"] == F.xxhash64(text)
    return is_true(
        (F.size(items) == 2) & F.get(items, 0).isNotNull() & ends_with_sentinel
    )


def _with_strict_parse(responses: DataFrame) -> DataFrame:
    """Add ``_flawless``: the parsed body if it is one well-formed object matching the schema, otherwise null."""
    body = F.col("body")
    items = F.col("_marked.items")
    wrapped = F.concat(F.lit('{"items":'), _wrap_with_sentinel(body), F.lit("}"))
    parsed = F.from_json(
        wrapped,
        _MARKED_SCHEMA,
        _STANDARD_JSON | {"columnNameOfCorruptRecord": "flawed"},
    )
    is_valid = F.isnull("_marked.flawed") & _is_object_with_sentinel(items, body)
    valid_body = F.when(is_valid, F.get(items, 0).dropFields("end_mark"))
    return (
        responses.withColumn("_marked", parsed)
        .withColumn("_flawless", valid_body)
        .drop("_marked")
    )


def _extract_last_rates(body: Column) -> Column:
    """Return a JSON document with only the last ``rates`` value if the key is duplicated, otherwise null.

    Spark's parser would fall back to an earlier value if the last one does not match the schema.
    """
    may_have_duplicates = body.contains("\\u") | (
        F.regexp_count(body, F.lit('"rates"')) > 1
    )
    has_duplicates = F.when(
        may_have_duplicates,
        F.size(F.filter(F.json_object_keys(body), lambda key: key == "rates")) > 1,
    )
    text, value = (
        F.from_json(body, f"rates {dtype}", _STANDARD_JSON)["rates"]
        for dtype in ("string", "variant")
    )
    is_quoted = (F.schema_of_variant(value) == "STRING") & (
        value.cast("string") == text
    )
    is_object = text.startswith("{") & ~is_true(is_quoted)
    return F.when(
        has_duplicates,
        F.when(is_object, F.concat(F.lit('{"rates":'), text, F.lit("}"))).otherwise(
            "{}"
        ),
    )
