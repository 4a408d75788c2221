SELECT * FROM default_view
