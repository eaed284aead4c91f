"""Column expressions for player messages and event rows.

A player message is a key (the user id as UTF-8 bytes) and a JSON value::

    {"movie_id": str, "frame_time": int, "event": {"type": str, "timestamp": int}}

Values come from many clients and are dirty, so decoding goes through Spark's
VARIANT type (``try_parse_json``): it keeps "member absent" apart from
"member is JSON null" and tells the JSON type of every member, which a
``from_json`` schema cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.settings import EVENT_TYPES

_INT_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def message_text(value: Column) -> Column:
    """The value as text, or null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _member(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


# Members of a message: (column prefix, JSON path). The message is the first element of an array.
_MEMBERS = (
    ("mid", "$[0].movie_id"),
    ("ft", "$[0].frame_time"),
    ("ev", "$[0].event"),
    ("et", "$[0].event.type"),
    ("ets", "$[0].event.timestamp"),
)

# The parser passes over what follows a complete value. A message is therefore read together
# with this mark behind it, which is only found if nothing else stands between.
_END = "end of message"


def with_message_checks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``errors`` and the typed members ``_movie_id, _frame_time,
    _event_type, _event_timestamp`` to a DataFrame of messages.

    The work is split into successive projections, each reading the columns
    of the previous one: the value is parsed once, each member is looked up
    once (its JSON type and raw value), and the rules then compare plain
    columns. Spark keeps such projections apart instead of inlining the
    parse into every rule.

    A member's JSON type is null when it is absent and ``VOID`` when it is an
    explicit JSON null.
    """
    # a repeated member keeps its last value, as JSON parsers commonly do
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = messages.columns
    text = message_text(F.col(value))
    read = messages.select("*", text.alias("_text"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]'))).alias("_read"))
    whole_text = F.try_variant_get("_read", "$[1]", "string") == _END
    parsed = read.withColumn("_v", F.when(whole_text, F.col("_read"))).drop("_read")
    v = F.col("_v")
    looked_up = parsed.select(
        *keep, "_text", F.col("_v").isNull().alias("_no_json"), is_object(_member(v, "$[0]")).alias("_obj"),
        *[F.schema_of_variant(_member(v, path)).alias(f"_{p}_t") for p, path in _MEMBERS],
        F.try_variant_get(v, "$[0].movie_id", "string").alias("_mid_s"),
        # parsing drops the fraction of 1.0, so whether a number is an integer shows in the text only
        F.regexp_extract(F.get_json_object("_text", "$.movie_id"), "^-?[0-9]+\\z", 0).alias("_mid_int"),
        F.try_variant_get(v, "$[0].frame_time", "bigint").alias("_ft_l"),
        F.try_variant_get(v, "$[0].frame_time", "string").alias("_ft_s"),
        F.try_variant_get(v, "$[0].event.type", "string").alias("_et_s"),
        F.try_variant_get(v, "$[0].event.timestamp", "bigint").alias("_ets_l"),
        F.try_variant_get(v, "$[0].event.timestamp", "string").alias("_ets_s"),
    )

    def whole(p: str) -> Column:
        t = F.col(f"_{p}_t")
        return (
            F.when(t.rlike(_NUMBER_TYPE), F.col(f"_{p}_l"))
            .when((t == "STRING") & F.col(f"_{p}_s").rlike(_INT_TEXT),
                  F.trim(F.col(f"_{p}_s")).try_cast("bigint"))
        )

    obj = F.col("_obj")
    ev_obj = obj & F.coalesce(F.col("_ev_t").startswith("OBJECT"), F.lit(False))
    mid_t = F.col("_mid_t")
    typed = looked_up.select(
        *keep, "_text", "_no_json", "_obj", "_mid_t", "_ft_t", "_ev_t", "_et_t", "_ets_t",
        ev_obj.alias("_ev_obj"),
        F.when(obj & ((mid_t == "STRING") | (mid_t.rlike(_INT_TYPE) & (F.col("_mid_int") != ""))), F.col("_mid_s"))
        # integers too long for any number type keep their text
        .when(obj & mid_t.rlike(_NUMBER_TYPE) & (F.col("_mid_int") != ""), F.col("_mid_int")).alias("_movie_id"),
        F.when(obj, whole("ft")).alias("_frame_time"),
        F.when(ev_obj & (F.col("_et_t") == "STRING"), F.col("_et_s")).alias("_event_type"),
        F.when(ev_obj, whole("ets")).alias("_event_timestamp"),
    )

    def absent(p: str) -> Column:
        return F.col(f"_{p}_t").isNull()

    def json_null(p: str) -> Column:
        return F.coalesce(F.col(f"_{p}_t") == "VOID", F.lit(False))

    def given(p: str) -> Column:
        return ~absent(p) & ~json_null(p)

    obj = F.col("_obj")
    ev_obj = F.col("_ev_obj")
    rules = [
        (F.col("_text").isNull(), "value is not UTF-8 text"),
        (F.col("_text").isNotNull() & F.col("_no_json"), "value is not JSON"),
        (~F.col("_no_json") & ~obj, "value is not a JSON object"),
        (obj & absent("mid"), "movie_id is missing"),
        (obj & json_null("mid"), "movie_id is null"),
        (obj & given("mid") & F.col("_movie_id").isNull(), "movie_id is not a string or integer"),
        (obj & absent("ft"), "frame_time is missing"),
        (obj & json_null("ft"), "frame_time is null"),
        (obj & given("ft") & F.col("_frame_time").isNull(), "frame_time is not a whole number"),
        (obj & (F.col("_frame_time") < 0), "frame_time is negative"),
        (obj & absent("ev"), "event is missing"),
        (obj & json_null("ev"), "event is null"),
        (obj & given("ev") & ~ev_obj, "event is not an object"),
        (ev_obj & json_null("et"), "event.type is null"),
        (ev_obj & given("et") & ~F.coalesce(F.col("_event_type").isin(*EVENT_TYPES), F.lit(False)),
         "event.type is unknown"),
        (ev_obj & json_null("ets"), "event.timestamp is null"),
        (ev_obj & given("ets") & F.col("_event_timestamp").isNull(),
         "event.timestamp is not a whole number"),
    ]
    none = F.array().cast("array<string>")
    broken = F.concat(*[F.when(c, F.array(F.lit(msg))).otherwise(none) for c, msg in rules])
    # The guard is always true, but spark_partition_id() is non-deterministic:
    # it stops the optimizer from pushing a later filter on ``errors`` below
    # these projections, which would inline the whole parse into the filter
    # condition and evaluate it there without code generation.
    errors = F.when(F.spark_partition_id() >= 0, broken)
    return typed.select(
        *keep, errors.alias("errors"),
        "_movie_id", "_frame_time", "_event_type", "_event_timestamp",
    )


def encode_message_value(
    movie_id: Column, frame_time: Column, event_type: Column, event_timestamp: Column
) -> Column:
    """Compact JSON bytes of a player message, members in protocol order."""
    body = F.struct(
        movie_id.cast("string").alias("movie_id"),
        frame_time.cast("long").alias("frame_time"),
        F.struct(
            event_type.cast("string").alias("type"),
            event_timestamp.cast("long").alias("timestamp"),
        ).alias("event"),
    )
    return F.encode(F.to_json(body), "UTF-8")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, fractions dropped toward the past."""
    return F.unix_seconds(ts)


def day_key(ts: Column, zone: str) -> Column:
    """Calendar day of ``ts`` in ``zone`` as the integer yyyymmdd.

    Independent of the session time zone: ``from_utc_timestamp`` shifts the
    instant by the zone's offset at that instant, and the day is read from the
    shifted epoch seconds.
    """
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    d = F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def normalized_rating(rating: Column) -> Column:
    """Star rating on the backfill scale: rating / 10 when positive, else 0."""
    return F.when(rating.isNull(), F.lit(None).cast("double")).when(
        rating > 0, rating / 10.0
    ).otherwise(F.lit(0.0))
