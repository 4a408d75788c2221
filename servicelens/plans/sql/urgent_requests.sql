SELECT * FROM default_view WHERE urgency = 'Urgente'
