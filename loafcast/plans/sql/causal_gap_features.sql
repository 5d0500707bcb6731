SELECT
    delivery_point_id, product_id, date, days_until_next_date, point_code, product_code,
    gaps[1] AS lag_num_days_1, gaps[2] AS lag_num_days_2, gaps[3] AS lag_num_days_3,
    gaps[4] AS lag_num_days_4, gaps[5] AS lag_num_days_5, gaps[6] AS lag_num_days_6,
    gaps[7] AS lag_num_days_7, gaps[8] AS lag_num_days_8, gaps[9] AS lag_num_days_9,
    gaps[10] AS lag_num_days_10, gaps[11] AS lag_num_days_11, gaps[12] AS lag_num_days_12,
    gaps[13] AS lag_num_days_13, gaps[14] AS lag_num_days_14, gaps[15] AS lag_num_days_15,
    gaps[16] AS lag_num_days_16, gaps[17] AS lag_num_days_17, gaps[18] AS lag_num_days_18,
    gaps[19] AS lag_num_days_19, gaps[20] AS lag_num_days_20, gaps[21] AS lag_num_days_21,
    gaps[22] AS lag_num_days_22, gaps[23] AS lag_num_days_23, gaps[24] AS lag_num_days_24,
    gaps[25] AS lag_num_days_25, gaps[26] AS lag_num_days_26, gaps[27] AS lag_num_days_27,
    gaps[28] AS lag_num_days_28, gaps[29] AS lag_num_days_29, gaps[30] AS lag_num_days_30,
    gaps[1] - gaps[2] AS num_days_differences_per_day,
    list_avg(gaps[:20]) AS mean_num_days_20day,
    list_stddev_samp(gaps[:20]) AS std_num_days_20day
FROM series_past
WHERE row_no > 31
