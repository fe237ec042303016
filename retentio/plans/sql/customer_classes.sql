{shop_classes}
