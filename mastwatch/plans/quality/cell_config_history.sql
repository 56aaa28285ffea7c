-- uses: keyed
WITH daily AS (
    SELECT *, (frequency_band, dl_earfcn, dl_bandwidth, tx_rx_mode) AS settings
    FROM keyed
    WHERE isfinite(frequency_band) AND isfinite(dl_earfcn) AND dl_bandwidth IS NOT NULL AND tx_rx_mode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enodeb_name, local_cell_id, day ORDER BY received_at DESC, row_id DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY enodeb_name, local_cell_id ORDER BY day)
)
SELECT enodeb_name, local_cell_id, CAST(row_number() OVER by_day AS INTEGER) AS version, day AS valid_from,
       lead(day) OVER by_day AS valid_to, frequency_band, dl_earfcn, dl_bandwidth, tx_rx_mode
FROM changes
WINDOW by_day AS (PARTITION BY enodeb_name, local_cell_id ORDER BY day)
