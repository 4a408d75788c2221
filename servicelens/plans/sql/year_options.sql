SELECT DISTINCT year FROM clean_requests WHERE year IS NOT NULL ORDER BY year DESC
