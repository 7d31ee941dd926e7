(SELECT sale.*, product_id_nk, product.start_date AS product_start, state_id_nk, state.start_date AS state_start
 FROM $sales sale, $loaded_products product, $loaded_states state, $loaded_flags flags
 WHERE in_calendar AND product.is_current AND state.is_current AND flags.is_current
   AND product_id_nk = product_id AND state_id_nk = customer_state_id AND $same_flags)
