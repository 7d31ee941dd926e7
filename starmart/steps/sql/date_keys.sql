SELECT $sale_columns, order_date_key, ship_date_key FROM $sales
