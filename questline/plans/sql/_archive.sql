-- Bronze archive: first archived copy per key, with the decoders' verdicts.
first_copy AS (
    SELECT * FROM reponses_brutes
    QUALIFY row_number() OVER (PARTITION BY source, identifiant, collecte_le ORDER BY archivee_le, reponse_id) = 1
),
bodies AS (
    SELECT *, CASE WHEN json_valid(charge) AND starts_with(ltrim(charge), '{') THEN charge::JSON END AS j
    FROM first_copy
),
player_dec AS (
    SELECT *, json_extract_string(j, '$.response.result') AS result_text,
           TRY_CAST(json_extract_string(j, '$.response.player_count') AS INTEGER) AS pc
    FROM bodies
),
price_blocks AS (
    SELECT *, json_extract(j, '$."' || identifiant || '"') AS block FROM player_dec
),
price_dec AS (
    SELECT *, coalesce(json_extract_string(block, '$.success') = 'true', false) AS success_ok,
           CASE WHEN json_type(json_extract(block, '$.data')) = 'OBJECT'
                THEN json_extract(block, '$.data.price_overview') END AS po
    FROM price_blocks
),
price_vals AS (
    SELECT *,
           po IS NULL OR json_type(po) = 'NULL' OR trim(po::VARCHAR) IN ('{}', '[]', '""', '0', 'false') AS po_empty,
           TRY_CAST(json_extract_string(po, '$.final') AS BIGINT) AS final_cents,
           TRY_CAST(json_extract_string(po, '$.initial') AS BIGINT) AS initial_cents,
           TRY_CAST(json_extract_string(po, '$.discount_percent') AS SMALLINT) AS discount,
           json_extract_string(po, '$.currency') AS cur
    FROM price_dec
),
aud_dec AS (
    SELECT *,
           CASE WHEN json_type(json_extract(j, '$.data')) = 'ARRAY' THEN json_extract(j, '$.data') END AS streams,
           coalesce(length(json_extract_string(j, '$.pagination.cursor')) > 0, false) AS has_cursor
    FROM price_vals
),
decoded AS (
    SELECT *,
           CASE WHEN result_text IS NULL THEN 'result=None'
                WHEN result_text <> '1' THEN 'result=' || result_text
                WHEN pc IS NULL THEN 'player_count absent de la reponse' END AS player_reason,
           CASE WHEN NOT success_ok THEN 'success=false cote Steam'
                WHEN po_empty THEN 'aucun price_overview expose'
                WHEN final_cents IS NULL THEN 'price_overview sans montant final' END AS price_reason,
           CASE WHEN streams IS NULL THEN 'champ data absent de la reponse' END AS audience_reason,
           coalesce(list_sum([coalesce(TRY_CAST(json_extract_string(x, '$.viewer_count') AS BIGINT), 0)
                              FOR x IN json_extract(streams, '$[*]')]), 0) AS viewers,
           CAST(json_array_length(streams) AS INTEGER) AS n_streams
    FROM aud_dec
),
archive AS (
    SELECT *,
           CASE WHEN erreur_transport IS NOT NULL THEN left(erreur_transport, 500)
                WHEN source = 'steam_player_count' THEN player_reason
                WHEN source = 'steam_appdetails' THEN price_reason
                WHEN source = 'twitch_viewers' THEN audience_reason
                ELSE 'source inconnue' END AS motif_rejet
    FROM decoded
),
players_decoded AS (
    SELECT reponse_id, TRY_CAST(identifiant AS BIGINT) AS steam_appid, collecte_le,
           CASE WHEN player_reason IS NULL THEN pc END AS player_count, player_reason AS motif_rejet
    FROM archive WHERE source = 'steam_player_count' AND erreur_transport IS NULL
),
prices_decoded AS (
    SELECT reponse_id, TRY_CAST(identifiant AS BIGINT) AS steam_appid, collecte_le,
           CASE WHEN price_reason IS NULL THEN CAST(final_cents * 0.01 AS DECIMAL(10, 2)) END AS price_final,
           CASE WHEN price_reason IS NULL THEN CAST(coalesce(initial_cents, final_cents) * 0.01 AS DECIMAL(10, 2)) END AS price_initial,
           CASE WHEN price_reason IS NULL THEN coalesce(discount, 0) END AS discount_percent,
           CASE WHEN price_reason IS NULL THEN coalesce(cur, 'EUR') END AS currency,
           price_reason AS motif_rejet
    FROM archive WHERE source = 'steam_appdetails' AND erreur_transport IS NULL
),
audience_decoded AS (
    SELECT reponse_id, identifiant AS twitch_game_id, collecte_le,
           CASE WHEN audience_reason IS NULL THEN viewers END AS viewer_count,
           CASE WHEN audience_reason IS NULL THEN n_streams END AS stream_count,
           CASE WHEN audience_reason IS NULL THEN has_cursor AND n_streams >= 100 END AS truncated,
           audience_reason AS motif_rejet
    FROM archive WHERE source = 'twitch_viewers' AND erreur_transport IS NULL
),
snapshots AS (
    SELECT steam_appid, collecte_le AS collected_at, price_final, price_initial, discount_percent, currency
    FROM prices_decoded
    WHERE motif_rejet IS NULL AND steam_appid IN (SELECT steam_appid FROM game_mapping)
      AND discount_percent BETWEEN 0 AND 100 AND price_final >= 0 AND (price_initial IS NULL OR price_initial >= 0)
)
