-- uses: readings
-- The readings on earth, once per zoom, with their tile.
SELECT readings.*, CAST(zoom AS INTEGER) AS zoom,
       CAST(least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1) AS INTEGER) AS x,
       CAST(greatest(0, least(2 ** zoom - 1, floor(
           2 ** zoom * (1 - asinh(tan(radians(greatest(-85.05112878, least(85.05112878, lat))))) / pi()) / 2
       ))) AS INTEGER) AS y
FROM readings, range(25) AS zooms(zoom)
WHERE abs(lat) <= 90 AND abs(lon) <= 180
