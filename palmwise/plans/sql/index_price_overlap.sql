SELECT i.month_date, i.fao_veg_oil_index, p.cpo_price, p.soyoil_price, p.sunflower_price, p.rapeseed_price
FROM price_index i JOIN commodity_prices p ON i.month_date = p.month_date
