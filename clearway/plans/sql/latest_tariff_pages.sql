SELECT hs_code, fetched_on, html FROM pages_latest
