{retail_rfm_quartiles}
