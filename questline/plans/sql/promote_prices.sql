SELECT * FROM price_facts
