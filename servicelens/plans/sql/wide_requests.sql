SELECT * FROM wide_requests
