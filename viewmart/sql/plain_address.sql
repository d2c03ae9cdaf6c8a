-- email_address without outer spaces and with A-Z in lower case; null if nothing is left.
nullif(
    translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    ''
)
