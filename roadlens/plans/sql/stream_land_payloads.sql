-- Final content of the streamed landing: the batch landing.
<<land_feed_payloads>>
