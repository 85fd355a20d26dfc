SELECT export_id, strftime(date_min, '%d %b %Y') AS period_start, strftime(date_max, '%d %b %Y') AS period_end,
       format('{:,}', total_opens) AS opens_text, format('{:,}', unique_readers) AS readers_text,
       format('{:,}', total_clicks) AS clicks_text, format('{:.1f}%', click_rate) AS rate_text,
       format('{:,}', total_downloads) AS downloads_text
FROM kpis
