SELECT * FROM ({shop_classes}) ORDER BY purchase DESC NULLS LAST, id ASC
