SELECT
    delivery_point_id, product_id, date, sale, point_code, product_code,
    day_of_week, month, quarter, season, week_in_month, holidays,
    sales[1] AS lag_sales_1, sales[2] AS lag_sales_2, sales[3] AS lag_sales_3,
    sales[4] AS lag_sales_4, sales[5] AS lag_sales_5, sales[6] AS lag_sales_6,
    sales[7] AS lag_sales_7, sales[8] AS lag_sales_8, sales[9] AS lag_sales_9,
    sales[10] AS lag_sales_10, sales[11] AS lag_sales_11, sales[12] AS lag_sales_12,
    sales[13] AS lag_sales_13, sales[14] AS lag_sales_14, sales[15] AS lag_sales_15,
    sales[16] AS lag_sales_16, sales[17] AS lag_sales_17, sales[18] AS lag_sales_18,
    sales[19] AS lag_sales_19, sales[20] AS lag_sales_20, sales[21] AS lag_sales_21,
    sales[22] AS lag_sales_22, sales[23] AS lag_sales_23, sales[24] AS lag_sales_24,
    sales[25] AS lag_sales_25, sales[26] AS lag_sales_26, sales[27] AS lag_sales_27,
    sales[28] AS lag_sales_28, sales[29] AS lag_sales_29, sales[30] AS lag_sales_30,
    sales[1] - sales[2] AS sales_differences_per_day,
    list_avg(sales[:7]) AS mean_sales_7day,
    list_stddev_samp(sales[:7]) AS std_sales_7day
FROM series_past
WHERE row_no > 30
