-- Suppliers linked by address or by hand.
SELECT src, dst FROM same_address_links
UNION
SELECT src, dst FROM hand_entered_links
