SELECT * FROM current_requests
