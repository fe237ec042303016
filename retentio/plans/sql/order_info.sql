{shop_order_info}
