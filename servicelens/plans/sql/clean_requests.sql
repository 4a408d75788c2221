SELECT * FROM clean_requests
