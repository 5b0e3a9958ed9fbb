SELECT hs_code, nullif(duty, '') AS duty, benchmark_eur_kg, anti_dumping, nullif(description_en, '') AS description_en,
    nullif(description_zh, '') AS description_zh, looked_up_on, nullif(link, '') AS link FROM refreshed
