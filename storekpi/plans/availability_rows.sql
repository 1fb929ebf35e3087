-- Availability rows, with whether their reason counts and their value after the bundle override.
SELECT item.*,
       item.availability_percentage AS availability,
       date_trunc('month', item.date)::DATE AS month_start,
       reason.id IS NOT NULL AS has_reason,
       reason.text AS reason_text,
       -- The reasons that are the store's own fault.
       (item.mar_reason_id IS NULL OR reason.text IN (
           'Operational Issue', 'Kesalahan mematikan opsi alat makan', 'Menu Lupa Diaktifkan',
           'Store Tidak Memberikan Alasan', 'Store Belum Siap Beroperasi', 'Peralatan Rusak',
           'Lainnya')) IS TRUE AS is_counted,
       -- The bundle items.
       item.item_name IN (
           'Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Geprek',
           'Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Katsu',
           'Paket Mie Goreng Hot Spicy Scramble Egg + Ayam Spicy',
           'Paket Mie Goreng Hot Spicy Scramble Egg + Set Wings',
           'Paket Mie Goreng Hot Spicy Scramble Egg + Beef',
           'Paket Mie Goreng Scramble Egg + Beef',
           'Paket Mie Goreng Double + Scramble Egg + Ayam Geprek',
           'Paket Mie Goreng Scramble Egg + 2 Ayam Geprek',
           'Paket Mie Goreng Scramble Egg + Ayam Geprek',
           'Paket Mie Goreng Scramble Egg + Set Wings') AS is_bundle,
       if(is_bundle AND availability > 0, 100, availability) AS adjusted
FROM mar_items item
LEFT JOIN mar_reasons reason ON reason.id = item.mar_reason_id
