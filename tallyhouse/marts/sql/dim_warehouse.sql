SELECT md5(CAST(id AS VARCHAR)) AS id, raw_warehouse.id AS warehouse_nk, name AS warehouse_name,
       city, province, country, zipcode AS zip_code, pic,
       CASE WHEN scrapwarehouse THEN 'Scrap Warehouse' ELSE 'Regular Warehouse' END AS warehouse_type,
       CASE WHEN suspended THEN 'Suspended' ELSE 'Active' END AS warehouse_status
FROM raw_warehouse
