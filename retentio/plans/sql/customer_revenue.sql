{shop_revenue}
