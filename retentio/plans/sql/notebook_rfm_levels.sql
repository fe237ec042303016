{retail_rfm_levels}
