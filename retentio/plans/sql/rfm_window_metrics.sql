{shop_rfm_window}
