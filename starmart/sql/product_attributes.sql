product_sku, product_name, product_category, item_group, kit_type, channels, demographic, retail_price
