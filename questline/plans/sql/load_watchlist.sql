SELECT position, steam_appid, unified_name, developer, genre, _nom_steam AS steam_name
FROM watchlist WHERE NOT coalesce(_desactive, false)
