SELECT 'dim_games' AS table_name, count(*) AS row_count FROM dim
UNION ALL SELECT 'dim_stores', count(*) FROM store
UNION ALL SELECT 'fact_prices', count(*) FROM price_facts
UNION ALL SELECT 'fact_popularity_history', count(*) FROM facts
