-- Panel admission over the candidates: keep = ids divisible by 7, exclude = ids divisible by 11.
pb AS (
    SELECT c.*, CASE WHEN json_valid(details) THEN json_extract(details::JSON, '$."' || steam_appid::VARCHAR || '"') END AS block
    FROM panel_candidates c
),
pd AS (
    SELECT *, coalesce(json_extract_string(block, '$.success') = 'true', false) AS ok,
           CASE WHEN json_type(json_extract(block, '$.data')) = 'OBJECT' THEN json_extract(block, '$.data') END AS data
    FROM pb
),
pe AS (
    SELECT *, json_extract_string(data, '$.type') AS typ, json_extract_string(data, '$.name') AS store_name,
           regexp_replace(lower(nom_attendu), '[^a-z0-9]', '', 'g') AS ne,
           regexp_replace(lower(json_extract_string(data, '$.name')), '[^a-z0-9]', '', 'g') AS ns,
           coalesce(json_extract_string(data, '$.genres[*].description'), []) AS genres,
           json_extract_string(data, '$.developers[*]') AS devs
    FROM pd
),
pf AS (
    SELECT *, CASE WHEN NOT ok THEN 'success'
                   WHEN typ IS DISTINCT FROM 'game' THEN 'type'
                   WHEN NOT coalesce(length(ne) > 0 AND length(ns) > 0 AND (contains(ne, ns) OR contains(ns, ne)), false) THEN 'name'
                   WHEN steam_appid % 11 = 0 THEN 'excluded'
                   WHEN NOT list_contains(genres, 'Indie') AND steam_appid % 7 <> 0 THEN 'not_indie' END AS reason
    FROM pe
),
panel AS (
    SELECT candidate_id, steam_appid, nom_attendu AS unified_name, reason IS NULL AS admitted, reason,
           CASE WHEN reason IS NULL THEN CASE WHEN len(coalesce(devs, [])) > 0 THEN devs[1] ELSE 'inconnu' END END AS developer,
           CASE WHEN reason IS NULL THEN coalesce(
                list_filter(genres, lambda x: x NOT IN ('Indie', 'Early Access', 'Free To Play', 'Casual'))[1],
                CASE WHEN list_contains(genres, 'Indie') THEN 'Indie' END) END AS genre,
           CASE WHEN reason IS NULL AND ns IS DISTINCT FROM ne THEN store_name END AS steam_name
    FROM pf
)
