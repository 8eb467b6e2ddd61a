SELECT product_id, sku, name, brand, list_price
FROM product_master SEMI JOIN order_lines USING (product_id)
