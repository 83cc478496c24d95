"""Payload decoding: the reject rules and amounts of each API's response."""

from __future__ import annotations

from decimal import Decimal

from questline.operators import bronze

ROW_DDL = "reponse_id bigint, source string, identifiant string, charge string, erreur_transport string"


def _archive(spark, rows):
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, ROW_DDL).withColumn("collecte_le", F.current_timestamp())


def test_player_counts(spark):
    """Made-up bodies: a count, zero, other results, texts and numbers that no table holds."""
    bodies = {
        '{"response": {"result": 1, "player_count": 73}}': (73, None),
        '{"response":{"player_count":0,"result":1}}': (0, None),
        '{"response":{"result":42}}': (None, "result=42"),
        '{"response":{"result":"1","player_count":73}}': (None, "result=1"),
        '{"response":{"result":null,"player_count":73}}': (None, "result=None"),
        '{"response":{"result":1}}': (None, "player_count absent de la reponse"),
        '{"response":{"result":1,"player_count":2147483648}}': (None, bronze.REASON_OUT_OF_RANGE),
        "{}": (None, "result=None"),
        '{"response": {"resu': (None, "result=None"),
    }
    rows = [(n, bronze.PLAYERS, "10", body, None) for n, body in enumerate(bodies)] + [(99, bronze.PLAYERS, "10", None, "ReadTimeout")]
    got = {r.reponse_id: (r.player_count, r.motif_rejet) for r in bronze.decode_player_counts(_archive(spark, rows)).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_prices(spark):
    """Made-up bodies: defaults, missing blocks, a success that is only a text, amounts that no table holds."""
    block = lambda overview: f'{{"31":{{"success":true,"data":{{"price_overview":{overview}}}}}}}'
    bodies = {
        block('{"currency":"EUR","initial":4050,"final":1215,"discount_percent":70}'): (Decimal("12.15"), Decimal("40.50"), 70, "EUR", None),
        block('{"final":123456,"currency":"USD"}'): (Decimal("1234.56"), Decimal("1234.56"), 0, "USD", None),
        block('{"final":0}'): (Decimal("0.00"), Decimal("0.00"), 0, "EUR", None),
        block('{"final":9999999999}'): (Decimal("99999999.99"), Decimal("99999999.99"), 0, "EUR", None),
        block('{"final":10000000000}'): (None, None, None, None, bronze.REASON_OUT_OF_RANGE),
        block('{"final":5,"discount_percent":40000}'): (None, None, None, None, bronze.REASON_OUT_OF_RANGE),
        block("{}"): (None, None, None, None, "aucun price_overview expose"),
        '{"31":{"success":true,"data":[]}}': (None, None, None, None, "aucun price_overview expose"),
        '{"31":{"success":false}}': (None, None, None, None, "success=false cote Steam"),
        '{"31":{"success":"true","data":{"price_overview":{"final":5}}}}': (None, None, None, None, "success=false cote Steam"),
        '{"32":{"success":true,"data":{"price_overview":{"final":5}}}}': (None, None, None, None, "success=false cote Steam"),
    }
    rows = [(n, bronze.PRICES, "31", body, None) for n, body in enumerate(bodies)]
    got = {r.reponse_id: tuple(r)[3:] for r in bronze.decode_prices(_archive(spark, rows)).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_audience(spark):
    full_page = ",".join(['{"viewer_count":1}'] * 100)
    rows = [
        (1, bronze.AUDIENCE, "7", '{"data":[{"viewer_count":7},{}]}', None),
        (2, bronze.AUDIENCE, "7", '{"data":[]}', None),
        (3, bronze.AUDIENCE, "7", "{}", None),
        (4, bronze.AUDIENCE, "7", '{"data":[' + full_page + '],"pagination":{"cursor":"abc"}}', None),
        (5, bronze.AUDIENCE, "7", '{"data":[' + full_page + '],"pagination":{}}', None),
        (6, bronze.AUDIENCE, "7", '{"data":[{"viewer_count":3}],"pagination":{"cursor":"abc"}}', None),
    ]
    got = {r["reponse_id"]: r for r in bronze.decode_audience(_archive(spark, rows)).collect()}
    assert (got[1]["viewer_count"], got[1]["stream_count"], got[1]["truncated"]) == (7, 2, False)
    assert (got[2]["viewer_count"], got[2]["stream_count"], got[2]["motif_rejet"]) == (0, 0, None)
    assert got[3]["motif_rejet"] == "champ data absent de la reponse" and got[3]["viewer_count"] is None
    assert (got[4]["viewer_count"], got[4]["stream_count"], got[4]["truncated"]) == (100, 100, True)
    assert got[5]["truncated"] is False
    assert got[6]["truncated"] is False


def test_archive_first_copy_wins_and_reasons(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ddl = ("reponse_id bigint, source string, identifiant string, collecte_le timestamp, statut_http int, "
           "charge string, erreur_transport string, archivee_le timestamp")
    long_error = "HTTPError: 503 " + "x" * 900  # made-up transport error text
    rows = [
        (1, bronze.PLAYERS, "10", t0, 200, '{"response":{"player_count":5,"result":1}}', None, t0 + dt.timedelta(seconds=5)),
        (2, bronze.PLAYERS, "10", t0, 200, '{"response":{"player_count":9,"result":1}}', None, t0 + dt.timedelta(hours=3)),
        (2, bronze.PLAYERS, "10", t0, 200, '{"response":{"player_count":9,"result":1}}', None, t0 + dt.timedelta(hours=3)),
        (3, bronze.PLAYERS, "11", t0, 503, None, long_error, t0),
        (4, bronze.PRICES, "12", t0, 200, "not json", None, t0),
    ]
    arch = {(r["identifiant"], r["source"]): r for r in bronze.archive_responses(spark.createDataFrame(rows, ddl)).collect()}
    assert len(arch) == 3
    assert arch[("10", bronze.PLAYERS)]["reponse_id"] == 1 and arch[("10", bronze.PLAYERS)]["exploitable"]
    r = arch[("11", bronze.PLAYERS)]
    assert not r["exploitable"] and r["motif_rejet"] == long_error[:500]
    r = arch[("12", bronze.PRICES)]
    assert not r["exploitable"] and r["motif_rejet"]


def test_decoding_calls_equals_decoding_the_archive(spark):
    """The feeds decoded below the dedupe equal the decoders over the archive."""
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    later = t0 + dt.timedelta(minutes=5)
    ddl = ("reponse_id bigint, source string, identifiant string, collecte_le timestamp, statut_http int, "
           "charge string, erreur_transport string, archivee_le timestamp")
    ok = '{"response":{"player_count":5,"result":1}}'
    price = '{"12":{"success":true,"data":{"price_overview":{"currency":"EUR","initial":500,"final":250,"discount_percent":50}}}}'
    rows = [
        # the first archived copy has a transport error: the key decodes to nothing
        (1, bronze.PLAYERS, "10", t0, 503, None, "ReadTimeout", t0),
        (2, bronze.PLAYERS, "10", t0, 200, ok, None, later),
        # same archive instant: the smaller id wins
        (4, bronze.PLAYERS, "11", t0, 200, '{"response":{"result":2}}', None, t0),
        (3, bronze.PLAYERS, "11", t0, 200, ok, None, t0),
        (5, bronze.PLAYERS, "11", later, 200, ok, None, later),
        (6, bronze.PRICES, "12", t0, 200, price, None, t0),
        (7, bronze.PRICES, "12", t0, 200, "not json", None, later),
        (8, bronze.PRICES, "13", t0, 200, None, None, t0),
        (9, bronze.AUDIENCE, "g1", t0, 200, '{"data":[{"viewer_count":3},{}],"pagination":{}}', None, t0),
        (9, bronze.AUDIENCE, "g1", t0, 200, '{"data":[{"viewer_count":3},{}],"pagination":{}}', None, t0),
        (10, bronze.AUDIENCE, None, t0, 200, '{"pagination":{}}', None, t0),
    ]
    calls = spark.createDataFrame(rows, ddl)
    archive = bronze.archive_full(calls)
    for source, decoder in bronze.DECODERS.items():
        want = decoder(archive)
        got = bronze.decode_calls(calls, source)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    players = {r["reponse_id"]: r["player_count"] for r in bronze.decode_calls(calls, bronze.PLAYERS).collect()}
    assert players == {3: 5, 5: 5}


def test_decoding_calls_equals_decoding_the_archive_on_tables(spark, data_dir):
    import os

    for sub in ("sf0.01", "odd"):
        calls = spark.read.parquet(os.path.join(data_dir, sub, "reponses_brutes.parquet"))
        archive = bronze.archive_full(calls)
        for source, decoder in bronze.DECODERS.items():
            want = decoder(archive)
            got = bronze.decode_calls(calls, source)
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, (sub, source)
