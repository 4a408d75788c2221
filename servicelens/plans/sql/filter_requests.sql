SELECT * FROM normalised
WHERE asset_class IN ('Maquinaria Agrícola', 'Maquinaria Pesada', 'Herramienta Agrícola', 'Instalaciones', 'Otros')
  AND year IS NOT NULL AND month_label IS NOT NULL AND location IS NOT NULL
