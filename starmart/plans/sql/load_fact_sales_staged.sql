SELECT $fact_columns FROM $matched_sales
