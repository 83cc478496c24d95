"""Bronze: the archive of every API call, and the decoders of its payloads.

The archive keeps one row per ``(source, identifiant, collecte_le)``: the
first archived copy wins (smallest ``archivee_le``, then ``reponse_id``).
A row is usable exactly when it has no reject reason. The reason is the
transport error (first 500 characters) or the decoder's verdict for its
source. Decoders are JSON projections with ``from_json``; the whole payload
is never materialised beyond the fields they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.binding import let

# Bronze source names, one per polled API.
PLAYERS = "steam_player_count"
PRICES = "steam_appdetails"
AUDIENCE = "twitch_viewers"

# Reject reasons worded as the platform logs them.
REASON_NO_PLAYER_COUNT = "player_count absent de la reponse"
REASON_PRICE_NOT_SUCCESS = "success=false cote Steam"
REASON_NO_PRICE_OVERVIEW = "aucun price_overview expose"
REASON_NO_AUDIENCE_DATA = "champ data absent de la reponse"
REASON_NO_FINAL_PRICE = "price_overview sans montant final"
REASON_UNKNOWN_SOURCE = "source inconnue"
REASON_OUT_OF_RANGE = "valeur hors de portee des tables"

TRANSPORT_REASON_CHARS = 500
STREAM_PAGE_SIZE = 100
MOST_CENTS = 10**10 - 1  # decimal(10,2)
MOST_PERCENT = 2**15 - 1  # smallint

ARCHIVE_KEY = ["source", "identifiant", "collecte_le"]
ARCHIVE_COLUMNS = [
    "reponse_id",
    "source",
    "identifiant",
    "collecte_le",
    "statut_http",
    "exploitable",
    "motif_rejet",
    "charge",
    "archivee_le",
]

# JSON shapes read by the decoders. Leaves are read as text so that any JSON
# value survives the parse and the rules below can decide on it; only the two
# status fields are typed, since the text "1" or "true" is not a success.
_PLAYER_SCHEMA = "response struct<result: bigint, player_count: string>"
_BLOCK_SCHEMA = "success boolean, data string"
_DATA_SCHEMA = "price_overview string"
_OVERVIEW_SCHEMA = "currency string, initial string, final string, discount_percent string"
_AUDIENCE_SCHEMA = "data array<struct<viewer_count: string>>, pagination struct<cursor: string>"

_JSON_OPTS = {"mode": "PERMISSIVE"}


# ---------------------------------------------------------------- decoders


def player_fields(charge: Column) -> tuple[Column, Column]:
    """``(player_count, reason)`` for a players payload.

    ``response.result`` must be the integer 1, else ``result=<v>`` (``None``
    when absent); then ``player_count`` must be present and fit its column.
    Zero is valid.
    """

    def fields(r: Column) -> Column:
        count = r["player_count"].try_cast("int")
        other = F.coalesce(F.get_json_object(charge, "$.response.result"), F.lit("None"))
        reason = (
            F.when(~F.coalesce(r["result"] == 1, F.lit(False)), F.concat(F.lit("result="), other))
            .when(r["player_count"].try_cast("decimal(38,0)").isNull(), F.lit(REASON_NO_PLAYER_COUNT))
            .when(count.isNull(), F.lit(REASON_OUT_OF_RANGE))
        )
        return F.struct(F.when(reason.isNull(), count).alias("count"), reason.alias("reason"))

    out = let(F.from_json(charge, _PLAYER_SCHEMA, _JSON_OPTS)["response"], fields)
    return out["count"], out["reason"]


def price_fields(charge: Column, appid_text: Column) -> dict[str, Column]:
    """Price columns and reason for a store-detail payload.

    The block keyed by the app id must have ``success`` true; its ``data``
    must be an object with a non-empty ``price_overview``. Amounts are cents;
    ``initial`` defaults to ``final``, discount to 0 and currency to EUR.
    Values that the price columns cannot hold are a reject of their own.
    Each level of the payload is parsed once per row (``let``).
    """
    blocks = F.from_json(charge, "map<string,string>", _JSON_OPTS)
    block = F.from_json(F.try_element_at(blocks, appid_text), _BLOCK_SCHEMA, _JSON_OPTS)

    def overview_of(b: Column) -> Column:
        data = b["data"]
        data_is_object = F.coalesce(F.startswith(F.ltrim(data), F.lit("{")), F.lit(False))
        return F.when(data_is_object, F.from_json(data, _DATA_SCHEMA, _JSON_OPTS)["price_overview"])

    def fields(b: Column, overview_text: Column, po: Column) -> Column:
        success_ok = F.coalesce(b["success"], F.lit(False))
        overview_empty = overview_text.isNull() | F.trim(overview_text).isin("{}", "[]", "", "0", "false", "null", '""')
        final = po["final"].try_cast("long")
        initial = F.coalesce(po["initial"].try_cast("long"), final)
        discount = F.coalesce(po["discount_percent"].try_cast("long"), F.lit(0))
        fits = final.between(-MOST_CENTS, MOST_CENTS) & initial.between(-MOST_CENTS, MOST_CENTS) & discount.between(-MOST_PERCENT, MOST_PERCENT)
        reason = (
            F.when(~success_ok, F.lit(REASON_PRICE_NOT_SUCCESS))
            .when(overview_empty, F.lit(REASON_NO_PRICE_OVERVIEW))
            .when(final.isNull(), F.lit(REASON_NO_FINAL_PRICE))
            .when(~fits, F.lit(REASON_OUT_OF_RANGE))
        )
        ok = reason.isNull()
        return F.struct(
            F.when(ok, (final.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")).alias("price_final"),
            F.when(ok, (initial.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")).alias("price_initial"),
            F.when(ok, discount.cast("smallint")).alias("discount_percent"),
            F.when(ok, F.coalesce(po["currency"], F.lit("EUR"))).alias("currency"),
            reason.alias("motif_rejet"),
        )

    out = let(
        block,
        lambda b: let(
            overview_of(b),
            lambda ov: let(F.from_json(ov, _OVERVIEW_SCHEMA, _JSON_OPTS), lambda po: fields(b, ov, po)),
        ),
    )
    return {c: out[c] for c in ("price_final", "price_initial", "discount_percent", "currency", "motif_rejet")}


def audience_fields(charge: Column) -> dict[str, Column]:
    """Viewer total, stream count and truncation flag of a live-stream payload.

    No ``data`` array is a reject; an empty array is 0 viewers over 0 streams.
    A stream without ``viewer_count`` counts 0. The page is truncated when a
    pagination cursor exists and the page is full.
    """

    def fields(j: Column) -> Column:
        data = j["data"]
        viewers = F.aggregate(
            data,
            F.lit(0).cast("long"),
            lambda acc, s: F.try_add(acc, F.coalesce(s["viewer_count"].try_cast("long"), F.lit(0).cast("long"))),
        )
        reason = F.when(data.isNull(), F.lit(REASON_NO_AUDIENCE_DATA)).when(viewers.isNull(), F.lit(REASON_OUT_OF_RANGE))
        ok = reason.isNull()
        streams = F.size(data)
        cursor = j["pagination"]["cursor"]
        truncated = F.coalesce(F.length(cursor) > 0, F.lit(False)) & (streams >= STREAM_PAGE_SIZE)
        return F.struct(
            F.when(ok, viewers).alias("viewer_count"),
            F.when(ok, streams).alias("stream_count"),
            F.when(ok, truncated).alias("truncated"),
            reason.alias("motif_rejet"),
        )

    out = let(F.from_json(charge, _AUDIENCE_SCHEMA, _JSON_OPTS), fields)
    return {c: out[c] for c in ("viewer_count", "stream_count", "truncated", "motif_rejet")}


def decoder_reason(source: Column, charge: Column, identifiant: Column) -> Column:
    """The decoder's reject reason for a payload of the given source (NULL = usable)."""
    return (
        F.when(source == PLAYERS, player_fields(charge)[1])
        .when(source == PRICES, price_fields(charge, identifiant)["motif_rejet"])
        .when(source == AUDIENCE, audience_fields(charge)["motif_rejet"])
        .otherwise(F.lit(REASON_UNKNOWN_SOURCE))
    )


# ---------------------------------------------------------------- archive


def first_archived(calls: DataFrame) -> DataFrame:
    """One row per archive key: the first archived copy.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*ARCHIVE_KEY).orderBy(F.col("archivee_le").asc(), F.col("reponse_id").asc())
    return calls.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_verdict(calls: DataFrame) -> DataFrame:
    """Add ``motif_rejet`` and ``exploitable`` to landed calls."""
    transport = F.substring(F.col("erreur_transport"), 1, TRANSPORT_REASON_CHARS)
    reason = F.when(F.col("erreur_transport").isNotNull(), transport).otherwise(
        decoder_reason(F.col("source"), F.col("charge"), F.col("identifiant"))
    )
    return calls.withColumn("motif_rejet", reason).withColumn("exploitable", F.col("motif_rejet").isNull())


def archive_full(calls: DataFrame) -> DataFrame:
    """Deduplicated archive rows with the verdict, keeping ``erreur_transport``.

    The verdict is computed per copy below the dedupe (it depends on the row
    alone), so filters on it stay above the window and never parse a payload
    again.
    """
    return first_archived(with_verdict(calls))


def archive_responses(calls: DataFrame) -> DataFrame:
    """The Bronze archive: one row per key with its usable flag and reason."""
    return archive_full(calls).select(*ARCHIVE_COLUMNS)


def _decodable(archive: DataFrame, source: str) -> DataFrame:
    return archive.filter((F.col("source") == source) & F.col("erreur_transport").isNull())


def _decoded_columns(source: str) -> list[Column]:
    """The decoder's columns of ``source`` between ``collecte_le`` and the end, from ``charge``."""
    if source == PLAYERS:
        count, reason = player_fields(F.col("charge"))
        return [count.alias("player_count"), reason.alias("motif_rejet")]
    if source == PRICES:
        cols = price_fields(F.col("charge"), F.col("identifiant"))
        return [cols[c].alias(c) for c in ("price_final", "price_initial", "discount_percent", "currency", "motif_rejet")]
    if source == AUDIENCE:
        cols = audience_fields(F.col("charge"))
        return [cols[c].alias(c) for c in ("viewer_count", "stream_count", "truncated", "motif_rejet")]
    raise KeyError(source)


def _title_column(source: str) -> Column:
    """The title id of a decoded row: Steam app id, or the Twitch game id for audiences."""
    if source == AUDIENCE:
        return F.col("identifiant").alias("twitch_game_id")
    return F.col("identifiant").try_cast("bigint").alias("steam_appid")


def _decode(archive: DataFrame, source: str) -> DataFrame:
    return _decodable(archive, source).select("reponse_id", _title_column(source), "collecte_le", *_decoded_columns(source))


def decode_player_counts(archive: DataFrame) -> DataFrame:
    """Player count or reject reason for each players row without transport error."""
    return _decode(archive, PLAYERS)


def decode_prices(archive: DataFrame) -> DataFrame:
    """Price row or reject reason for each store-detail row without transport error."""
    return _decode(archive, PRICES)


def decode_audience(archive: DataFrame) -> DataFrame:
    """Audience measures or reject reason for each live-stream row without transport error."""
    return _decode(archive, AUDIENCE)


DECODERS = {PLAYERS: decode_player_counts, PRICES: decode_prices, AUDIENCE: decode_audience}


def decode_calls(calls: DataFrame, source: str) -> DataFrame:
    """The decoder of ``source`` over the archive of ``calls``, computed from the landed calls.

    Every copy is decoded in one projection, then the first archived copy per
    key is kept and copies with a transport error are dropped: the same rows
    as decoding the archive, since decoding is per row. The dedupe shuffle
    then carries the decoded fields instead of the payload, and filters on
    the decoded fields stay above the window, so each payload is parsed once.
    """
    title = _title_column(source)
    decoded = calls.filter(F.col("source") == source).select(
        "reponse_id",
        *ARCHIVE_KEY,
        "archivee_le",
        F.col("erreur_transport").isNull().alias("_transport_ok"),
        title,
        *_decoded_columns(source),
    )
    names = decoded.columns[decoded.columns.index("_transport_ok") + 1 :]
    first = first_archived(decoded).filter(F.col("_transport_ok"))
    return first.select("reponse_id", names[0], "collecte_le", *names[1:])


# ---------------------------------------------------------------- reports


def reject_reasons(archive: DataFrame) -> DataFrame:
    """Rejects per source and exact reason over the whole archive."""
    return (
        archive.filter(~F.col("exploitable"))
        .groupBy("source", "motif_rejet")
        .agg(
            F.count(F.lit(1)).alias("rejects"),
            F.countDistinct("identifiant").alias("titles"),
            F.min("collecte_le").alias("first_seen"),
            F.max("collecte_le").alias("last_seen"),
        )
    )


def expiry(keep_days: dict[str, int], as_of: Column) -> Column:
    """Whether an archived row is past the retention period of its source; sources without one are kept."""
    expired = F.lit(False)
    for source, days in keep_days.items():
        limit = as_of - F.make_dt_interval(hours=F.lit(24 * days))
        expired = F.when(F.col("source") == source, F.col("collecte_le") < limit).otherwise(expired)
    return expired


def retention_volumes(archive: DataFrame, expired: Column, by: list[str]) -> DataFrame:
    """Rows and payload bytes that expire and that stay, per ``by``."""
    rows = archive.select(*by, "collecte_le", expired.alias("_old"), F.coalesce(F.octet_length("charge"), F.lit(0)).cast("bigint").alias("_size"))
    none = F.lit(0).cast("bigint")
    return rows.groupBy(*by).agg(
        F.count_if("_old").alias("expired_rows"),
        F.sum(F.when(F.col("_old"), F.col("_size")).otherwise(none)).alias("expired_bytes"),
        F.count_if(~F.col("_old")).alias("kept_rows"),
        F.sum(F.when(F.col("_old"), none).otherwise(F.col("_size"))).alias("kept_bytes"),
        F.min(F.when(~F.col("_old"), F.col("collecte_le"))).alias("oldest_kept"),
    )


def panel_validity(mapping: DataFrame, archive: DataFrame, as_of: Column, recent_days: int = 7) -> DataFrame:
    """How well each followed title's sources still answer, for titles withdrawn from sale.

    One row per active title and Steam source, also without any call. ``rejects_since``
    counts the unusable calls after the last usable one.
    """
    from questline.functions.numeric import half_up_ratio

    key = ["source", "identifiant"]
    calls = archive.filter(F.col("source").isin(PLAYERS, PRICES) & (F.col("collecte_le") <= as_of)).select(*key, "collecte_le", "exploitable")
    last = calls.filter("exploitable").groupBy(*key).agg(F.max("collecte_le").alias("last_usable"))
    recent = F.col("collecte_le") > as_of - F.make_dt_interval(days=F.lit(recent_days))
    since = ~F.col("exploitable") & (F.col("last_usable").isNull() | (F.col("collecte_le") > F.col("last_usable")))
    counts = calls.join(last, key, "left").groupBy(*key).agg(
        F.count_if(recent).alias("recent_calls"),
        F.count_if(recent & F.col("exploitable")).alias("_recent_usable"),
        F.count_if(~recent).alias("_earlier_calls"),
        F.count_if(~recent & F.col("exploitable")).alias("_earlier_usable"),
        F.max("last_usable").alias("last_usable"),
        F.count_if(since).alias("rejects_since"),
    )
    titles = mapping.filter("is_active").select(
        "steam_appid", "unified_name", F.col("steam_appid").cast("string").alias("identifiant"),
        F.explode(F.array(F.lit(PLAYERS), F.lit(PRICES))).alias("source"),
    )
    none = F.lit(0).cast("bigint")
    return titles.join(counts, key, "left").select(
        "steam_appid",
        "unified_name",
        "source",
        F.coalesce("recent_calls", none).alias("recent_calls"),
        half_up_ratio("_recent_usable", "recent_calls", 1, 5).alias("recent_usable_pct"),
        half_up_ratio("_earlier_usable", "_earlier_calls", 1, 5).alias("earlier_usable_pct"),
        "last_usable",
        F.coalesce("rejects_since", none).alias("rejects_since"),
    )


def source_health(archive: DataFrame, as_of: Column) -> DataFrame:
    """Calls, usable rows, rejects, usable share and last call per source over 24 h."""
    from questline.functions.numeric import half_up_ratio

    window = archive.filter(
        (F.col("collecte_le") >= as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("collecte_le") <= as_of)
    )
    agg = window.groupBy("source").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("exploitable")).alias("usable"),
        F.max("collecte_le").alias("last_call"),
    )
    return agg.select(
        "source",
        "calls",
        "usable",
        (F.col("calls") - F.col("usable")).alias("rejects"),
        half_up_ratio("usable", "calls", 1, 5).alias("usable_pct"),
        "last_call",
    )
