"""Sentences labelled one by one, not drawn from the training formats. All values are made up for the tests."""

# PII spans are delimited by « and ». None matches a strict format, so only the model can detect them.
PII_SENTENCES = [
    "If the gate is locked, ring Dana on «(415) 555-0132» before noon.",
    "Our night desk answers at «312-555-0178» all week.",
    "Questions? «646.555.0191» is the front office.",
    "My cell is «5035550126» if you get lost.",
    "Toll free: «1-800-555-0199», Monday to Friday.",
    "They left a voicemail from «206 555 0143» last night.",
    "The London office is on «020 7946 0958» until five.",
    "Text me on my mobile, «07700 900123», when you land.",
    "Vous pouvez me joindre au «01 99 00 12 34» demain matin.",
    "Rückfragen bitte unter Telefon «030 23125678» stellen.",
    "Mi teléfono es el «612 34 56 78», gracias.",
    "Reception (Sydney): «(02) 5550 1234»",
    "Please fax the signed form to «555-0166» today.",
    "Send the draft to «maria.lopez [at] example [dot] com» by Friday.",
    "I am «kim at example dot org» these days.",
    "Bewerbungen an «jürgen.weiß@example.de» richten.",
    "Maintainer: «t.okafor(at)example.net»",
    "The applicant gave «078-05-1120» on the tax form.",
    "Their SSN is «219099999» according to the file.",
    "Social Security no. «457 55 5462» appears twice.",
    "Rent goes to «GB82 WEST 1234 5698 7654 32» on the first.",
    "Bitte überweisen Sie auf «DE89370400440532013000».",
    "Refund to «NL91 ABNA 0417 1643 00», please.",
    "Virement sur le «FR14 2004 1010 0505 0001 3M02 606» avant lundi.",
    "The login came from «2001:db8:85a3::8a2e:370:7334» at night.",
    "ssh failed for root from «fe80::1ff:fe23:4567:890a» port 22",
    "They paid with «4111.1111.1111.1111» at the till.",
    "Card on file: «5555/5555/5555/4444», expires soon.",
]
NON_PII_SENTENCES = [
    "Replace the seal with item 402-118-7765 at overhaul.",
    "SKU 718-442-9031 is out of stock.",
    "Your order 8845120937 has shipped.",
    "See invoice 2023-004417 for the details.",
    "The city had 8 336 817 inhabitants at the last census.",
    "Der Umsatz lag bei 12.450.000 Euro.",
    "The war lasted from 1914-1918 and changed the map.",
    "Released on 2021-11-30 after a long delay.",
    "The meeting moved to 14.03.2025 at short notice.",
    "Logged at 2024-06-01 08:15:22 by the scheduler.",
    "Pi is roughly 3.14159265 for most purposes.",
    "The summit lies at 46.5586 7.8353 on the map.",
    "ISBN 978-0-306-40615-7 is the paperback.",
    "Upgrade to build 10.0.22631.3447 first.",
    "The epoch value was 1700000000 when it crashed.",
    "Winning numbers: 4 11 23 35 42 49",
    "Light travels 299792458 metres in a second.",
    "See Journal of Maps 12 (2016) 345-359 for a review.",
    "The patent 7,654,321 expired last year.",
    "The adapter reports 3c:22:fb:91:0a:7e as its hardware name.",
    "Use std::vector rather than a raw array.",
    "Install lodash@4.17.21 from the registry.",
    "We bought 40 @ 2.75 each.",
    "Commit 9f2c41d7703358ab fixes the leak.",
    "Postal code 94105-1804 covers the block.",
    "Sizes run 36 38 40 42 44 in this line.",
    "The stock number 5306-00-151-1411 is a bolt.",
    "Case 219-44-1057 was dismissed in the spring.",
    "The file is 1073741824 bytes long.",
    "Drawing 114-205-3310 shows the bracket.",
]
