SELECT * FROM src_sales
