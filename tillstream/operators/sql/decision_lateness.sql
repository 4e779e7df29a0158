-- Every decision with the lateness of the later-running of its two events.
-- uses: decisions, event_lateness
SELECT d.*, greatest(c.lateness_ms, p.lateness_ms) AS lateness_ms
FROM decisions d
JOIN event_lateness c ON c.event_kind = 'checkout' AND c.row_no = d.checkout_row
JOIN event_lateness p ON p.event_kind = 'payment' AND p.row_no = d.payment_row
