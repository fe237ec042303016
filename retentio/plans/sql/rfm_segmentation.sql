{shop_rfm_segmentation}
