(SELECT sale.*, product_key, state_key, flags_key
 FROM $sales sale, stored_dim_product product, stored_dim_state state, stored_dim_flags flags
 WHERE product.is_current AND state.is_current AND flags.is_current
   AND product_id_nk = product_id AND state_id_nk = customer_state_id AND $same_flags)
