SELECT category_id, classification || ' ' || name AS label,
       CASE WHEN (contains(u, 'AGRICOLA') OR contains(u, 'AGRÍCOLA')) AND contains(u, 'MAQUINARIA') THEN 'Maquinaria Agrícola'
            WHEN (contains(u, 'AGRICOLA') OR contains(u, 'AGRÍCOLA')) AND contains(u, 'HERRAMIENTA') THEN 'Herramienta Agrícola'
            WHEN contains(u, 'PESADA') THEN 'Maquinaria Pesada'
            WHEN contains(u, 'INSTALACION') OR contains(u, 'INSTALACIÓN') THEN 'Instalaciones'
            ELSE 'Otros' END AS asset_class
FROM (SELECT *, upper(coalesce(classification || ' ' || name, 'None')) AS u FROM categories)
