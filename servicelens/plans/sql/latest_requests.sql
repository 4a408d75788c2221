SELECT request_id, description FROM default_view ORDER BY request_id DESC LIMIT 30
