SELECT d.detailid, c.id AS item_category_id, d.invoiceid, i.no AS item_no, i.name AS item_name,
       i.unit1name AS unit_name, i.unitprice AS list_price, w.name AS warehouse_name, d.quantity
FROM raw_invoice_detail d
JOIN raw_item i ON i.id = d.itemid
JOIN raw_item_category c ON c.name = i.itemcategoryname
JOIN raw_warehouse w ON w.id = d.warehouseid
