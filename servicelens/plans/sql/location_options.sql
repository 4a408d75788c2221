SELECT DISTINCT location FROM clean_requests
WHERE year = (SELECT max(year) FROM clean_requests)
  AND asset_class IN ('Maquinaria Agrícola', 'Maquinaria Pesada', 'Herramienta Agrícola', 'Instalaciones')
  AND location IS NOT NULL
ORDER BY location
