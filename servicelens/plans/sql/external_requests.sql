SELECT * FROM default_view
WHERE provider NOT IN ('S/E', 'Nan', 'None', '', 'Serv. Internos', 'Serv.internos', '0', 'Servicio Interno')
