{shop_purchase_months}
