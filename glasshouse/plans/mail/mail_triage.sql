WITH marked AS (
    SELECT message_id, mailbox_id, folder,
           (row_number() OVER (PARTITION BY mailbox_id, folder ORDER BY received_at DESC, message_id))::INT AS recency,
           coalesce(if(folder = 'mutations',
               lower(sender.email_address.address) IN ('admin@bulbs.example', 'office@broker.example'),
               lower(sender.email_address.address) IN ('feed@auction.example', 'codes@office.example')
                   AND (subject ILIKE '%mutatie gln codes%' OR body_preview ILIKE '%mutatie gln codes%')
           ), false) AS accepted
    FROM (SELECT DISTINCT * FROM mail_messages) WHERE folder IN ('gln_feed', 'mutations')
)
SELECT *, accepted AND recency <= if(folder = 'mutations', 2, 1) AS selected FROM marked
