-- Each event's last accepted delivery.
SELECT * FROM {{accepted_deliveries}} WHERE turn = deliveries
